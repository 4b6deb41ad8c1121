SELECT hash AS loc_id, id AS address_id,
       CASE WHEN regexp_full_match(number, ' *[+-]?[0-9]+ *') THEN try_cast(number AS INTEGER) END AS house_number,
       postcode::VARCHAR AS postcode_text, lat AS latitude, lon AS longitude, state
FROM hub_locations
