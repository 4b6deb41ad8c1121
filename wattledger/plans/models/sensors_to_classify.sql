-- The sensors whose appliance is predicted, with the label they are scored against.
-- uses: timed_readings, sensors, current_mappings
SELECT loc_id, sensor_id, nullif(lower(trim(device, ' ')), '') AS label
FROM (SELECT loc_id, sensor_id FROM timed_readings, sensors WHERE vals[slot] BETWEEN 0 AND 100
      GROUP BY ALL HAVING count(*) >= 24)
LEFT JOIN current_mappings USING (loc_id, sensor_id)
WHERE label IS NULL OR right(loc_id, 1) IN ('0', '1', '2', '3')
