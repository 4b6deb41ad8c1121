-- Every combination of a reading, sensor, location, mapping and tariff of any year that a run can bill.
-- uses: timed_readings, sensors, zones
WITH single AS (
    SELECT loc_id, id AS sensor_id, any_value(description) AS description
    FROM sensor_mappings
    GROUP BY ALL
    HAVING count(*) = 1
),
located AS (
    SELECT r.loc_id, r.dt, r.vals, l.state, timezone(zones.tz, to_timestamp(r.ts)) AS local_time
    FROM timed_readings r JOIN hub_locations l ON l.hash = r.loc_id JOIN zones ON zones.tz = l.tz
)
SELECT strftime(local_time, '%Y-%m-%d %H:%M:%S.000') AS ts, m.description AS device, m.location, t.type,
       vals[slot] AS kwh, t.rate AS cents_per_kwh,
       sign(kwh * t.rate) * floor(abs(kwh * t.rate) * 10000 + 0.5) / 10000 AS cost,
       r.state, r.loc_id, r.dt, t.year
FROM located r
JOIN single s ON s.loc_id = r.loc_id
JOIN sensors USING (sensor_id)
JOIN sensor_mappings m ON m.loc_id = r.loc_id AND m.description = s.description AND m.state = r.state
JOIN electricity_rates t ON t.state = r.state AND left(t.to_time, 2) = strftime(local_time, '%H')
