-- The mean power of each counted value over the interval since its hub's previous reading.
-- uses: latest_readings, sensors
SELECT loc_id, sensor_id, ts, vals[slot] * 3600000 / seconds AS power
FROM (SELECT *, ts - lag(ts) OVER (PARTITION BY loc_id ORDER BY ts) AS seconds FROM latest_readings), sensors
WHERE seconds BETWEEN 60 AND 7200 AND vals[slot] BETWEEN 0 AND 100
