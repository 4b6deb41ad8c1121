-- uses: placed_homes, latest_values
SELECT floor(lon * 100)::INTEGER AS cell_x, floor(lat * 100)::INTEGER AS cell_y, count(*) AS hub_count,
       count(kwh) AS reporting_hubs, coalesce(sum(kwh), 0) AS kwh
FROM placed_homes LEFT JOIN (SELECT loc_id, sum(kwh) AS kwh FROM latest_values GROUP BY loc_id) USING (loc_id)
GROUP BY ALL
