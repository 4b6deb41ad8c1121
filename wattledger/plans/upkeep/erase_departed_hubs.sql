-- uses: priced_values
WITH stored(table_name, partition_name, id) AS (
    SELECT 'readings', 'dt=' || dt, loc_id FROM hub_readings
    UNION ALL SELECT 'locations', 'state=' || state, hash FROM hub_locations
    UNION ALL SELECT 'mappings', 'state=' || state, loc_id FROM sensor_mappings
    UNION ALL SELECT 'requests', '', loc_id FROM pricing_requests
    UNION ALL SELECT 'costs', 'state=' || state, loc_id FROM priced_values
),
departed AS (
    SELECT nullif(lower(trim(loc_id, ' ')), '') AS gone FROM hub_readings GROUP BY ALL HAVING max(landed_at) < 1575158400
)
SELECT table_name, partition_name, count(gone) AS rows_erased, count(DISTINCT gone) AS hubs_erased,
       count(*) - count(gone) AS rows_left, count(DISTINCT hub) - count(DISTINCT gone) AS hubs_left
FROM (SELECT *, nullif(lower(trim(id, ' ')), '') AS hub FROM stored) LEFT JOIN departed ON hub = gone
GROUP BY ALL
