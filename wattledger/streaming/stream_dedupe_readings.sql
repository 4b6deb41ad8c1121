SELECT DISTINCT loc_id, ts, data.* FROM hub_readings WHERE loc_id IS NOT NULL AND ts IS NOT NULL
