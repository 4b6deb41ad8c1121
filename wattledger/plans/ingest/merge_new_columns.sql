-- uses: json_fields, usage_objects, sensors
WITH filled AS (
    SELECT dt, column_name, count(*) AS non_null
    FROM json_fields
    WHERE table_name = 'usage' AND kind <> 'NULL'
      AND (len(path) = 1 AND path[1] NOT IN ('loc_id', 'ts', 'data')
           OR len(path) = 2 AND path[1] = 'data' AND path[2] NOT IN (SELECT sensor_id FROM sensors))
    GROUP BY ALL
)
SELECT dt, column_name, row_count, coalesce(non_null, 0) AS non_null
FROM (SELECT dt, count(*) AS row_count FROM usage_objects GROUP BY dt)
CROSS JOIN (SELECT DISTINCT column_name FROM filled)
LEFT JOIN filled USING (dt, column_name)
