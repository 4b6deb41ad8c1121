WITH RECURSIVE stays AS (SELECT DISTINCT hash AS loc_id, nullif(id, '') AS id FROM hub_locations WHERE hash <> ''),
reached(loc_id, group_id) USING KEY (loc_id) AS (
    SELECT DISTINCT loc_id, loc_id FROM stays
    UNION ALL
    SELECT known.loc_id, min(reached.group_id)
    FROM reached
    JOIN stays here USING (loc_id)
    JOIN stays sharer USING (id)
    JOIN recurring.reached known ON known.loc_id = sharer.loc_id AND reached.group_id < known.group_id
    GROUP BY known.loc_id
),
sizes AS (
    SELECT group_id, count(DISTINCT loc_id) AS hub_count, count(DISTINCT id) AS address_count
    FROM reached JOIN stays USING (loc_id)
    GROUP BY group_id
)
SELECT loc_id, group_id, hub_count, address_count FROM reached JOIN sizes USING (group_id)
