-- The raw mapping lines whose declared fields have their types.
-- uses: mapping_objects
SELECT record ->> '$.loc_id' AS loc_id, record ->> '$.id' AS id, record ->> '$.description' AS description,
       record ->> '$.location' AS location, try_cast(record ->> '$.watts' AS INTEGER) AS watts,
       try_cast(record ->> '$.last_modified' AS INTEGER) AS last_modified, state, file_path, record
FROM mapping_objects
WHERE list_bool_and([coalesce(json_type(record, path), 'NULL') IN ('NULL', 'VARCHAR')
                     FOR path IN ['$.loc_id', '$.id', '$.description', '$.location']])
  AND list_bool_and([coalesce(json_type(record, path), 'NULL') = 'NULL'
                     OR json_type(record, path) IN ('BIGINT', 'UBIGINT') AND try_cast((record ->> path) AS INTEGER) IS NOT NULL
                     FOR path IN ['$.watts', '$.last_modified']])
