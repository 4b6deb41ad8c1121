-- uses: listed_readings, sensors, zones
WITH mapped AS (
    SELECT loc_id, id AS sensor_id, count(*) AS mappings, any_value(description) AS description
    FROM sensor_mappings
    GROUP BY ALL
),
equipped AS (
    SELECT DISTINCT s.loc_id, s.sensor_id, l.state, zones.tz
    FROM mapped s
    JOIN sensor_mappings m USING (loc_id, description)
    JOIN hub_locations l ON l.hash = s.loc_id AND l.state = m.state
    JOIN zones ON zones.tz = l.tz
),
priced AS (
    SELECT DISTINCT loc_id, sensor_id, ts, dt
    FROM (FROM listed_readings WHERE plausible) r
    JOIN equipped e USING (loc_id)
    JOIN electricity_rates t
      ON t.state = e.state AND t.year = year(dt) AND left(to_time, 2) = strftime(timezone(tz, to_timestamp(ts)), '%H')
)
SELECT dt,
       CASE WHEN NOT plausible THEN 'bad_time'
            WHEN NOT EXISTS (FROM hub_locations WHERE hash = r.loc_id) THEN 'no_location'
            WHEN NOT EXISTS (FROM hub_locations JOIN zones USING (tz) WHERE hash = r.loc_id) THEN 'bad_zone'
            WHEN mappings IS NULL THEN 'no_mapping'
            WHEN mappings > 1 THEN 'mapped_twice'
            WHEN NOT EXISTS (FROM equipped e WHERE e.loc_id = r.loc_id AND e.sensor_id = r.sensor_id) THEN 'no_device'
            WHEN priced.loc_id IS NULL THEN 'no_tariff'
            ELSE 'priced' END AS reason,
       count(*) AS value_count, coalesce(sum(kwh) FILTER (kwh BETWEEN 0 AND 100), 0) AS kwh
FROM (SELECT *, vals[slot] AS kwh FROM listed_readings, sensors) r
LEFT JOIN mapped USING (loc_id, sensor_id)
LEFT JOIN priced USING (loc_id, sensor_id, ts, dt)
GROUP BY dt, reason
