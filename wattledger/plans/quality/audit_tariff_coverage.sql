-- uses: timed_readings, zoned_homes
WITH in_use AS (
    SELECT state, year(local_time)::INTEGER AS year, month(local_time)::INTEGER AS month,
           hour(local_time)::INTEGER AS hour, count(*) AS readings
    FROM (SELECT state, timezone(tz, to_timestamp(ts)) AS local_time FROM timed_readings JOIN zoned_homes USING (loc_id))
    GROUP BY ALL
)
SELECT u.state, u.year, u.month, hour, readings, count(rate) AS tariff_rows, count(DISTINCT rate) AS distinct_rates,
       CASE WHEN tariff_rows = 0 THEN 'missing' WHEN tariff_rows = 1 THEN 'ok'
            WHEN distinct_rates = 1 THEN 'repeated' ELSE 'conflict' END AS status
FROM in_use u
LEFT JOIN electricity_rates t
  ON t.state = u.state AND t.year = u.year AND t.month = u.month AND left(to_time, 2) = printf('%02d', hour)
 AND isfinite(rate)
GROUP BY u.state, u.year, u.month, hour, readings
