-- The hours on which the forecast is scored, with the truth and the baseline.
-- uses: timed_readings
WITH kept AS (
    SELECT *
    FROM timed_readings
    WHERE ts <= landed_at
    QUALIFY row_number() OVER (PARTITION BY loc_id, ts ORDER BY landed_at DESC, sort_key DESC) = 1
),
hours AS (
    SELECT *, hour_start >= max(hour_start) OVER (PARTITION BY loc_id) - 23 * 3600 AS is_test
    FROM (SELECT loc_id, ts // 3600 * 3600 AS hour_start, sum(counted_kwh) AS kwh FROM kept GROUP BY ALL)
    WHERE kwh IS NOT NULL
)
SELECT loc_id, hour_start, kwh AS actual_kwh, baseline_kwh
FROM hours
JOIN (SELECT loc_id, avg(kwh) AS baseline_kwh FROM hours WHERE NOT is_test GROUP BY loc_id HAVING count(*) >= 72)
USING (loc_id)
WHERE is_test
