-- uses: listed_readings
SELECT dt,
       CASE WHEN loc_id IS NULL OR loc_id = '' THEN 'no_hub'
            WHEN loc_id NOT IN (SELECT hash FROM hub_locations WHERE hash IS NOT NULL) THEN 'unknown_hub'
            WHEN NOT plausible THEN 'bad_time'
            WHEN ts > landed_at THEN 'future'
            WHEN list_count(vals) = 0 THEN 'no_data'
            WHEN len(list_filter(vals, lambda kwh: kwh NOT BETWEEN 0 AND 100)) > 0 THEN 'bad_value'
            ELSE 'ok' END AS verdict,
       count(*) AS row_count, count(DISTINCT loc_id) AS hub_count
FROM listed_readings
GROUP BY dt, verdict
