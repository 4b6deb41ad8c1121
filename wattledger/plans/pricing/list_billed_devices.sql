-- uses: sensors
SELECT own.loc_id, sensor_id, billed.description AS device, billed.location, billed.state
FROM (FROM sensor_mappings QUALIFY count(*) OVER (PARTITION BY loc_id, id) = 1) own
JOIN sensors ON sensor_id = own.id
JOIN sensor_mappings billed USING (loc_id, description)
