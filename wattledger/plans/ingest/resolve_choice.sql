-- uses: mapping_objects
SELECT file_path, line_no,
       CASE WHEN json_type(record, '$.watts') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> '$.watts' AS BIGINT) END AS watts_long,
       CASE WHEN json_type(record, '$.watts') IN ('DOUBLE', 'UBIGINT') AND watts_long IS NULL
            THEN (record ->> '$.watts')::DOUBLE END AS watts_double,
       CASE WHEN json_type(record, '$.watts') = 'VARCHAR'
            THEN record ->> '$.watts' END AS watts_string,
       CASE WHEN json_type(record, '$.last_modified') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> '$.last_modified' AS BIGINT) END AS last_modified_long,
       CASE WHEN json_type(record, '$.last_modified') IN ('DOUBLE', 'UBIGINT') AND last_modified_long IS NULL
            THEN (record ->> '$.last_modified')::DOUBLE END AS last_modified_double,
       CASE WHEN json_type(record, '$.last_modified') = 'VARCHAR'
            THEN record ->> '$.last_modified' END AS last_modified_string
FROM mapping_objects
