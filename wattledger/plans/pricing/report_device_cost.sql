-- uses: price_usage
WITH totals AS (
    SELECT loc_id, device, round(sum(cost::DECIMAL(18, 4)) * 0.01, 2)::DECIMAL(18, 2) AS dollars
    FROM price_usage
    WHERE ts::TIMESTAMP::DATE = DATE '2019-12-21'
    GROUP BY ALL
)
SELECT loc_id, device, '$' || dollars AS total_cost,
       row_number() OVER (PARTITION BY loc_id ORDER BY '$' || dollars DESC, device)::INTEGER AS text_position,
       row_number() OVER (PARTITION BY loc_id ORDER BY dollars DESC, device)::INTEGER AS amount_position
FROM totals
