-- The homes that have a usable position.
-- uses: homes
SELECT loc_id, lon, lat
FROM homes
WHERE loc_id <> '' AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND (lon <> 0 OR lat <> 0)
