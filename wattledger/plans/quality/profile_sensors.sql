-- uses: unpivot_sensors
SELECT dt, sensor_id, count(*) AS row_count, count(*) - count(kwh) AS null_count,
       count(kwh) - count(valid) AS invalid_count, count(*) FILTER (kwh = 0) AS zero_count,
       count(DISTINCT valid) AS distinct_count, min(valid) AS min_kwh, max(valid) AS max_kwh, avg(valid) AS mean_kwh
FROM (SELECT *, CASE WHEN kwh BETWEEN 0 AND 100 THEN kwh END AS valid FROM unpivot_sensors)
GROUP BY dt, sensor_id
