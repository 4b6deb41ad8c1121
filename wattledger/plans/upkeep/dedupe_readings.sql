SELECT *, count(*) OVER reading AS copies, count(DISTINCT list_value(*COLUMNS('^s_'))) OVER reading AS versions
FROM (SELECT loc_id, ts, data.*, dt, landed_at FROM hub_readings)
WHERE loc_id IS NOT NULL AND ts IS NOT NULL
WINDOW reading AS (PARTITION BY loc_id, ts)
QUALIFY row_number() OVER (
    PARTITION BY loc_id, ts
    ORDER BY landed_at DESC, s_01 DESC, s_02 DESC, s_03 DESC, s_04 DESC, s_05 DESC,
             s_06 DESC, s_07 DESC, s_08 DESC, s_09 DESC, s_10 DESC, dt DESC) = 1
