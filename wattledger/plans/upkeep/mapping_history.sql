WITH deliveries AS (
    SELECT loc_id, id, last_modified::BIGINT AS valid_from, description, location, watts
    FROM sensor_mappings
    WHERE loc_id IS NOT NULL AND id IS NOT NULL AND last_modified IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY loc_id, id, last_modified ORDER BY description DESC, location DESC, watts DESC) = 1
),
starts AS (
    SELECT *
    FROM deliveries
    QUALIFY (description, location, watts)
        IS DISTINCT FROM lag((description, location, watts)) OVER (PARTITION BY loc_id, id ORDER BY valid_from)
)
SELECT loc_id, id, (row_number() OVER sensor)::INTEGER AS version, description, location, watts, valid_from,
       lead(valid_from) OVER sensor AS valid_to
FROM starts
WINDOW sensor AS (PARTITION BY loc_id, id ORDER BY valid_from)
