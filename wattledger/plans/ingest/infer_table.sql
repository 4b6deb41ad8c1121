-- uses: json_fields, usage_objects, mapping_objects
SELECT table_name, column_name, false AS is_partition,
       CASE WHEN bool_and(kind = 'NULL') THEN 'string'
            WHEN bool_and(kind IN ('NULL', 'BIGINT')) THEN 'bigint'
            WHEN bool_and(kind IN ('NULL', 'BIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind IN ('NULL', 'BOOLEAN')) THEN 'boolean'
            ELSE 'string' END AS data_type,
       count(*) FILTER (kind <> 'NULL') AS non_null
FROM json_fields
GROUP BY table_name, column_name
HAVING NOT bool_or(kind = 'OBJECT')
UNION ALL
SELECT 'usage', 'dt', true, 'date', count(*) FROM usage_objects
UNION ALL
SELECT 'mappings', 'state', true, 'string', count(*) FROM mapping_objects
