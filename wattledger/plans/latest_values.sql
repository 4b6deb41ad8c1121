-- The counted sensor values of the latest readings.
-- uses: latest_readings, sensors
SELECT loc_id, ts, sensor_id, vals[slot] AS kwh
FROM latest_readings, sensors
WHERE vals[slot] BETWEEN 0 AND 100
