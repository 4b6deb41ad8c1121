-- uses: timed_readings
SELECT loc_id, (ts // 3600 - hours_back) * 3600 AS window_start, count(*) AS readings, sum(counted_kwh) AS kwh
FROM timed_readings, generate_series(0, 2) AS windows(hours_back)
GROUP BY ALL
HAVING round(kwh, 6) >= 15
