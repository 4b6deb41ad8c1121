-- uses: timed_readings
WITH marked AS (
    SELECT loc_id, ts,
           max(ts) OVER (PARTITION BY loc_id ORDER BY landed_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts
               AS behind
    FROM timed_readings
    WHERE ts <= landed_at
)
SELECT loc_id, count(*) AS readings, count(*) FILTER (behind > 21600) AS late_readings,
       max(behind) FILTER (behind > 21600) AS max_behind, max(ts) AS newest_ts
FROM marked
GROUP BY loc_id
