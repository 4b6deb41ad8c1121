-- The share of each local hour in a hub's energy, for the hubs that are segmented.
-- uses: timed_readings, zoned_homes
WITH hours AS (
    SELECT loc_id, hour(timezone(tz, to_timestamp(ts))) AS hour, sum(counted_kwh) AS kwh
    FROM timed_readings JOIN zoned_homes USING (loc_id)
    WHERE counted_kwh IS NOT NULL
    GROUP BY ALL
)
SELECT loc_id, list(kwh / total ORDER BY hour) AS shares
FROM (SELECT *, sum(kwh) OVER (PARTITION BY loc_id) AS total FROM hours)
WHERE total > 0
GROUP BY loc_id
HAVING count(*) = 24
