-- uses: typed_location_lines
WITH both_sides AS (
    SELECT *, true AS is_stored FROM hub_locations
    UNION ALL BY NAME
    SELECT * EXCLUDE (file_path, further), false AS is_stored FROM typed_location_lines
)
SELECT hash, lon, lat, number, street, unit, city, district, region, postcode, id, tz, state, landed_at,
       CASE WHEN is_stored THEN 'kept'
            WHEN bool_or(is_stored) OVER (PARTITION BY hash) THEN 'updated'
            ELSE 'inserted' END AS action
FROM both_sides
WHERE hash <> ''
QUALIFY row_number() OVER (
    PARTITION BY hash
    ORDER BY landed_at DESC, is_stored DESC, state DESC, tz DESC, postcode DESC, lon DESC, lat DESC, id DESC,
             number DESC, street DESC, unit DESC, city DESC, district DESC, region DESC) = 1
