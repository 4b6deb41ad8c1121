-- Every counted value of every delivered reading, repeats included, at the tariff of its local month and hour.
-- uses: timed_readings, sensors, zoned_homes, current_mappings, latest_tariffs
WITH located AS (
    SELECT *, timezone(tz, to_timestamp(ts)) AS local_time,
           row_number() OVER (PARTITION BY loc_id, ts ORDER BY landed_at, sort_key, dt) AS delivery
    FROM timed_readings JOIN zoned_homes USING (loc_id)
)
SELECT r.loc_id, ts AS epoch, s.sensor_id, strftime(local_time, '%Y-%m-%d %H:%M:%S') AS local_ts, device, location,
       type, vals[slot] AS kwh, rate AS cents_per_kwh, sign(kwh * rate) * floor(abs(kwh * rate) * 10000 + 0.5) / 10000 AS cost,
       r.state, local_time::DATE AS local_day, strftime(local_time, '%Y-%m') AS month, first_rate, delivery
FROM located r
CROSS JOIN sensors s
JOIN latest_tariffs t
  ON t.state = r.state AND t.year = year(local_time) AND t.month = month(local_time)
 AND t.hour = strftime(local_time, '%H')
LEFT JOIN current_mappings m ON m.loc_id = r.loc_id AND m.sensor_id = s.sensor_id
WHERE vals[slot] BETWEEN 0 AND 100
