-- uses: readable_usage
WITH both_sides AS (
    SELECT loc_id, ts, data.*, dt, landed_at, true AS is_stored FROM hub_readings
    UNION ALL
    SELECT loc_id, ts, data.*, dt, landed_at, false FROM readable_usage
)
SELECT * EXCLUDE (is_stored),
       CASE WHEN is_stored THEN 'kept'
            WHEN bool_or(is_stored) OVER (PARTITION BY loc_id, ts) THEN 'updated'
            ELSE 'inserted' END AS action
FROM both_sides
WHERE loc_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY loc_id, ts
    ORDER BY landed_at DESC, is_stored DESC, s_01 DESC, s_02 DESC, s_03 DESC, s_04 DESC, s_05 DESC,
             s_06 DESC, s_07 DESC, s_08 DESC, s_09 DESC, s_10 DESC, dt DESC) = 1
