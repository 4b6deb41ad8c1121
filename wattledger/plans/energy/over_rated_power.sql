-- uses: sensor_powers, current_mappings
SELECT loc_id, sensor_id, device, watts, count(*) AS intervals, count(*) FILTER (is_excessive) AS excessive,
       max(power) AS max_watts, min(ts) FILTER (is_excessive) AS first_ts
FROM (SELECT *, power - 1.25 * watts > 1e-6 AS is_excessive
      FROM sensor_powers JOIN current_mappings USING (loc_id, sensor_id))
WHERE watts > 0
GROUP BY ALL
HAVING excessive > 0
