-- uses: timed_readings, zoned_homes
SELECT loc_id, strftime(timezone(tz, to_timestamp(ts)), '%Y-%m-%d %H:%M:%S') AS local_ts, tz,
       min(ts) AS first_ts, max(ts) AS second_ts
FROM timed_readings JOIN zoned_homes USING (loc_id)
GROUP BY loc_id, local_ts, tz
HAVING count(DISTINCT ts) > 1
