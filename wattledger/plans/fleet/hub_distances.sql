-- The great-circle distance between every two hubs within a kilometre, which is under 0.01 degrees of latitude.
-- uses: placed_homes
SELECT a.loc_id, b.loc_id AS neighbour_id,
       2 * 6371008.8 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS metres
FROM placed_homes a JOIN placed_homes b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01 AND a.loc_id <> b.loc_id
WHERE metres <= 1000
