-- The run over the default days, with the converted raw files in place of the loaded tables.
-- uses: convert_usage, convert_locations, convert_mappings, convert_rates, sensors, zones
WITH single AS (
    SELECT loc_id, id AS sensor_id, any_value(description) AS description
    FROM convert_mappings
    GROUP BY ALL
    HAVING count(*) = 1
),
located AS (
    SELECT r.loc_id, list_value(*COLUMNS('^s_')) AS vals, l.state, timezone(zones.tz, to_timestamp(r.ts)) AS local_time
    FROM (SELECT loc_id, ts, dt, data.* FROM convert_usage WHERE ts >= 946684800 AND ts < 4102444800) r
    JOIN convert_locations l ON l.hash = r.loc_id
    JOIN zones ON zones.tz = l.tz
    WHERE dt BETWEEN DATE '2019-12-21' AND DATE '2019-12-22'
)
SELECT strftime(local_time, '%Y-%m-%d %H:%M:%S.000') AS ts, m.description AS device, m.location, t.type,
       vals[slot] AS kwh, t.rate AS cents_per_kwh,
       sign(kwh * t.rate) * floor(abs(kwh * t.rate) * 10000 + 0.5) / 10000 AS cost, r.state, r.loc_id
FROM located r
JOIN single s ON s.loc_id = r.loc_id
JOIN sensors USING (sensor_id)
JOIN convert_mappings m ON m.loc_id = r.loc_id AND m.description = s.description AND m.state = r.state
JOIN convert_rates t ON t.state = r.state AND t.year = 2019 AND left(t.to_time, 2) = strftime(local_time, '%H')
