-- uses: readable_usage
SELECT dt, coalesce(loaded, 0) AS loaded, records - coalesce(loaded, 0) AS quarantined,
       coalesce(hub_count, 0) AS hub_count, max_ts
FROM (SELECT dt, count(*) FILTER (trim(line, ' ') <> '') AS records FROM usage_lines GROUP BY dt)
LEFT JOIN (SELECT dt, count(*) AS loaded, count(DISTINCT loc_id) AS hub_count, max(ts) AS max_ts
           FROM readable_usage
           GROUP BY dt) USING (dt)
