-- uses: latest_readings, sensors, current_mappings
WITH states AS (
    SELECT loc_id, sensor_id, ts, vals[slot] AS kwh, coalesce(kwh BETWEEN 0.02 AND 100, false) AS is_on
    FROM latest_readings, sensors
),
marked AS (
    SELECT *, coalesce(lag(is_on) OVER sensor AND ts - lag(ts) OVER sensor <= 5400, false) AS continues
    FROM states
    WINDOW sensor AS (PARTITION BY loc_id, sensor_id ORDER BY ts)
),
numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY loc_id, sensor_id ORDER BY ts) AS run
    FROM marked
    WHERE is_on
)
SELECT loc_id, sensor_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings, sum(kwh) AS kwh, device
FROM numbered LEFT JOIN current_mappings USING (loc_id, sensor_id)
GROUP BY loc_id, sensor_id, run, device
