-- uses: timed_readings
WITH marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY loc_id ORDER BY ts) > 7200, true) AS opens FROM timed_readings
)
SELECT loc_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings, coalesce(sum(counted_kwh), 0) AS kwh
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY loc_id ORDER BY ts) AS session FROM marked)
GROUP BY loc_id, session
