SELECT loc_id, id, description, location, watts, last_modified, state
FROM sensor_mappings
WHERE loc_id IS NOT NULL AND id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY loc_id, id ORDER BY last_modified DESC, description DESC, location DESC, watts DESC, state DESC) = 1
