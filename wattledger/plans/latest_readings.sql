-- The last delivered reading of each hub and instant.
-- uses: timed_readings
SELECT *
FROM timed_readings
QUALIFY row_number() OVER (PARTITION BY loc_id, ts ORDER BY landed_at DESC, sort_key DESC) = 1
