-- uses: listed_readings, sensors
SELECT loc_id, ts, dt, sensor_id, vals[slot] AS kwh FROM listed_readings, sensors
