-- uses: dated_requests, cost_candidates
WITH checked AS (
    SELECT *, coalesce(loc_id <> '' AND date_from IS NOT NULL AND date_to IS NOT NULL, false) AS is_valid
    FROM dated_requests
)
SELECT request_id, CASE WHEN is_valid THEN 'done' ELSE 'rejected' END AS status, count(c.loc_id) AS rows_added,
       coalesce(sum(cost::DECIMAL(18, 4)), 0)::DECIMAL(20, 4) AS cost_cents
FROM checked q
LEFT JOIN cost_candidates c
  ON is_valid AND c.loc_id = q.loc_id AND c.dt BETWEEN date_from AND date_to
 AND c.year BETWEEN year(date_from) AND year(date_to)
GROUP BY request_id, is_valid
