-- uses: priced_values
SELECT loc_id, month, count(DISTINCT local_day)::INTEGER AS days, sum(kwh) AS kwh,
       coalesce(sum(cost::DECIMAL(18, 4)) FILTER (type = 'peak'), 0)::DECIMAL(20, 4) AS peak_cents,
       coalesce(sum(cost::DECIMAL(18, 4)) FILTER (type = 'partial-peak'), 0)::DECIMAL(20, 4) AS partial_peak_cents,
       coalesce(sum(cost::DECIMAL(18, 4)) FILTER (type = 'off-peak'), 0)::DECIMAL(20, 4) AS off_peak_cents,
       coalesce(sum(cost::DECIMAL(18, 4)) FILTER (type IS NULL OR type NOT IN ('peak', 'partial-peak', 'off-peak')), 0)
           ::DECIMAL(20, 4) AS other_cents,
       round(sum(cost::DECIMAL(18, 4)) * 0.01, 2)::DECIMAL(18, 2) AS total_dollars
FROM priced_values
GROUP BY loc_id, month
