-- uses: timed_readings, sensors
WITH winners AS (
    SELECT * FROM timed_readings
    QUALIFY row_number() OVER (PARTITION BY dt, loc_id, ts ORDER BY landed_at DESC, sort_key DESC) = 1
)
SELECT loc_id, dt, sensor_id, count(*) AS value_count, sum(vals[slot]) AS kwh, max(vals[slot]) AS max_kwh,
       dt < DATE '2019-12-01' AS archived
FROM winners, sensors
WHERE vals[slot] BETWEEN 0 AND 100
GROUP BY loc_id, dt, sensor_id
