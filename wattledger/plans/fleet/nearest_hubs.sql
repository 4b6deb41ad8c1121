-- uses: hub_distances
SELECT loc_id, row_number() OVER (PARTITION BY loc_id ORDER BY round(metres * 1000), neighbour_id)::INTEGER AS position,
       neighbour_id, metres
FROM hub_distances
QUALIFY position <= 3
