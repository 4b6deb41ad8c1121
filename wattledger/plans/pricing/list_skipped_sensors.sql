-- uses: sensors
SELECT loc_id, sensor_id, count(*) AS mappings
FROM sensor_mappings JOIN sensors ON sensor_id = id
WHERE loc_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
