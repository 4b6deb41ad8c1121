-- Every field, at any depth, of every raw usage and mapping object, with its JSON type.
-- uses: usage_objects, mapping_objects
WITH RECURSIVE fields(table_name, dt, path, value) AS (
    SELECT 'usage', dt, []::VARCHAR[], record FROM usage_objects
    UNION ALL
    SELECT 'mappings', NULL, [], record FROM mapping_objects
    UNION ALL
    SELECT table_name, dt, list_append(path, key), coalesce(value -> ('$."' || key || '"'), 'null'::JSON)
    FROM (SELECT *, unnest(json_keys(value)) AS key FROM fields WHERE json_type(value) = 'OBJECT')
)
SELECT table_name, dt, path, array_to_string(path, '.') AS column_name,
       CASE WHEN json_type(value) = 'UBIGINT' AND try_cast(value AS BIGINT) IS NULL THEN 'DOUBLE'
            ELSE replace(json_type(value), 'UBIGINT', 'BIGINT') END AS kind
FROM fields
WHERE len(path) > 0
