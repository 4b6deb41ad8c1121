-- The sensor days on which disaggregation is scored, with the truth and the baseline.
-- uses: latest_values
SELECT *, avg(actual_kwh) OVER (PARTITION BY loc_id, utc_day) AS baseline_kwh
FROM (SELECT loc_id, DATE '1970-01-01' + (ts // 86400)::INTEGER AS utc_day, sensor_id, sum(kwh) AS actual_kwh
      FROM latest_values
      WHERE right(loc_id, 1) IN ('0', '1', '2', '3')
      GROUP BY ALL)
