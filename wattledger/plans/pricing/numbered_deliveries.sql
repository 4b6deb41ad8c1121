-- The deliveries of each hub and instant, numbered from the first to the last.
-- uses: timed_readings
SELECT loc_id, ts AS epoch, dt, landed_at,
       row_number() OVER (PARTITION BY loc_id, ts ORDER BY landed_at, sort_key, dt) AS delivery
FROM timed_readings
