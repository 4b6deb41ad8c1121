-- uses: timed_readings
SELECT loc_id, lag(ts) OVER (PARTITION BY loc_id ORDER BY ts) AS gap_start, ts AS gap_end, ts - gap_start AS gap_seconds
FROM timed_readings
WHERE ts <= landed_at
QUALIFY gap_seconds > 7200
