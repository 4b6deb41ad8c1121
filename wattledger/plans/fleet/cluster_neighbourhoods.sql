-- uses: hub_distances, placed_homes
WITH RECURSIVE reached(loc_id, least_id) USING KEY (loc_id) AS (
    SELECT loc_id, loc_id FROM placed_homes
    UNION ALL
    SELECT known.loc_id, min(reached.least_id)
    FROM reached
    JOIN hub_distances step ON step.loc_id = reached.loc_id AND metres <= 100
    JOIN recurring.reached known ON known.loc_id = step.neighbour_id AND reached.least_id < known.least_id
    GROUP BY known.loc_id
)
SELECT loc_id, least_id AS neighbourhood_id, count(*) OVER (PARTITION BY least_id) AS hub_count FROM reached
