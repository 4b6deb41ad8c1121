-- uses: sensors
WITH tested AS (
    SELECT loc_id, id,
           id IS NULL OR id NOT IN (SELECT sensor_id FROM sensors) AS unknown_sensor,
           description IS NULL OR description = '' AS no_description,
           id IS NOT NULL AND count(*) OVER (PARTITION BY loc_id, id) > 1 AS mapped_twice,
           EXISTS (FROM sensor_mappings o
                   WHERE o.loc_id = m.loc_id AND o.description = m.description AND o.id <> m.id) AS shared_description,
           NOT EXISTS (FROM hub_locations l WHERE l.hash = m.loc_id) AS unknown_hub,
           EXISTS (FROM hub_locations l WHERE l.hash = m.loc_id)
               AND NOT EXISTS (FROM hub_locations l WHERE l.hash = m.loc_id AND l.state = m.state) AS wrong_state
    FROM sensor_mappings m
    WHERE loc_id IS NOT NULL
)
SELECT loc_id, problem, count(*) AS row_count, list_sort(list_distinct(list(id))) AS sensor_ids
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (loc_id, id)) INTO NAME problem VALUE found)
WHERE found
GROUP BY loc_id, problem
