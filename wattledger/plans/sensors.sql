-- The ten sensors of a hub.
SELECT printf('s_%02d', slot) AS sensor_id, slot FROM generate_series(1, 10) AS slots(slot)
