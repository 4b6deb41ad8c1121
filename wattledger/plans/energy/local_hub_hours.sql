-- Each hub's energy per hour of its own clock.
-- uses: latest_readings, zoned_homes
SELECT loc_id, state, local_time::DATE AS local_day, hour(local_time)::INTEGER AS hour, sum(counted_kwh) AS kwh
FROM (SELECT *, timezone(tz, to_timestamp(ts)) AS local_time FROM latest_readings JOIN zoned_homes USING (loc_id))
WHERE counted_kwh IS NOT NULL
GROUP BY ALL
