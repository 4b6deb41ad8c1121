-- uses: json_fields, mapping_objects
WITH counts AS (
    SELECT 'mappings' AS source, column_name AS field_name, (SELECT count(*) FROM mapping_objects) AS row_count,
           count(*) FILTER (kind <> 'NULL') AS non_null
    FROM json_fields
    WHERE table_name = 'mappings' AND len(path) = 1
    GROUP BY column_name
    UNION ALL
    SELECT 'readings', regexp_replace(name, '^s_', 'data.s_'), (SELECT count(*) FROM hub_readings), non_null
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM (SELECT loc_id, ts, data.*, dt, landed_at FROM hub_readings))
          ON COLUMNS(*) INTO NAME name VALUE non_null)
)
SELECT *, row_count = 0 OR non_null > 0 AS kept FROM counts
