-- The hidden, null and implausible values that are estimated, with the truth and the baseline.
-- uses: latest_readings, sensors
WITH marked AS (
    SELECT loc_id, ts, sensor_id, CASE WHEN vals[slot] BETWEEN 0 AND 100 THEN vals[slot] END AS kwh,
           kwh IS NOT NULL AND ts // 60 % 47 <> 0 AS is_visible
    FROM latest_readings, sensors
)
SELECT loc_id, ts, sensor_id, kwh AS actual_kwh,
       avg(kwh) FILTER (is_visible) OVER (PARTITION BY loc_id, sensor_id) AS baseline_kwh
FROM marked
QUALIFY NOT is_visible AND baseline_kwh IS NOT NULL
