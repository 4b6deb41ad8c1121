-- uses: dated_requests, cost_candidates
WITH totals AS (
    SELECT c.loc_id, ts::TIMESTAMP::DATE AS local_day, device, count(*) AS row_count,
           sum(cost::DECIMAL(18, 4))::DECIMAL(20, 4) AS cost_cents,
           round(sum(cost::DECIMAL(18, 4)) * 0.01, 2)::DECIMAL(18, 2) AS dollars
    FROM dated_requests q
    JOIN cost_candidates c
      ON q.loc_id <> '' AND c.loc_id = q.loc_id AND c.dt BETWEEN date_from AND date_to
     AND c.year BETWEEN year(date_from) AND year(date_to)
    GROUP BY ALL
)
SELECT * EXCLUDE (dollars), '$' || dollars AS total_cost,
       row_number() OVER (PARTITION BY loc_id, local_day ORDER BY dollars DESC, device)::INTEGER AS amount_position
FROM totals
