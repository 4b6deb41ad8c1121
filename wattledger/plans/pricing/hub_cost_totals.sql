-- Control totals per hub of a run over the default days.
-- uses: price_usage
SELECT loc_id, count(*) AS row_count, count(cost) AS costed_rows,
       sum(cost::DECIMAL(18, 4))::DECIMAL(20, 4) AS cost_cents, min(ts) AS first_ts, max(ts) AS last_ts
FROM price_usage
GROUP BY loc_id
