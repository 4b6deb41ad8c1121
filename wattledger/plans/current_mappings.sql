-- What each sensor measures now.
SELECT loc_id, id AS sensor_id, description AS device, location, watts
FROM sensor_mappings
QUALIFY row_number() OVER (
    PARTITION BY loc_id, id ORDER BY last_modified DESC, description DESC, location DESC, watts DESC) = 1
