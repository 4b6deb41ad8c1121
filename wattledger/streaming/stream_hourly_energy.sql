-- uses: timed_readings, homes
SELECT state, ts // 3600 * 3600 AS hour_start, count(*) AS readings, coalesce(sum(counted_kwh), 0) AS kwh
FROM timed_readings LEFT JOIN homes USING (loc_id)
GROUP BY ALL
