-- The raw usage lines whose declared fields have their types.
-- uses: usage_objects
SELECT record ->> '$.loc_id' AS loc_id, try_cast(record ->> '$.ts' AS BIGINT) AS ts,
       json_transform(record -> '$.data', '{
           "s_01": "DOUBLE", "s_02": "DOUBLE", "s_03": "DOUBLE", "s_04": "DOUBLE", "s_05": "DOUBLE",
           "s_06": "DOUBLE", "s_07": "DOUBLE", "s_08": "DOUBLE", "s_09": "DOUBLE", "s_10": "DOUBLE"}') AS data,
       dt, landed_at, file_path, line_no, record
FROM usage_objects
WHERE coalesce(json_type(record, '$.loc_id'), 'NULL') IN ('NULL', 'VARCHAR')
  AND (coalesce(json_type(record, '$.ts'), 'NULL') IN ('NULL')
       OR json_type(record, '$.ts') IN ('BIGINT', 'UBIGINT') AND try_cast(record ->> '$.ts' AS BIGINT) IS NOT NULL)
  AND coalesce(json_type(record, '$.data'), 'NULL') IN ('NULL', 'OBJECT')
  AND list_bool_and([coalesce(json_type(record, printf('$.data.s_%02d', slot)), 'NULL')
                     IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') FOR slot IN range(1, 11)])
