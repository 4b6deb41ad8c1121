-- uses: latest_values
WITH versions AS (
    SELECT loc_id, id AS sensor_id, last_modified::BIGINT AS since, max(description) AS device
    FROM sensor_mappings
    WHERE last_modified IS NOT NULL
    GROUP BY ALL
)
SELECT v.loc_id, v.sensor_id, device, count(*) AS value_count, sum(kwh) AS kwh, min(ts) AS first_ts, max(ts) AS last_ts
FROM latest_values v
ASOF LEFT JOIN versions m ON m.loc_id = v.loc_id AND m.sensor_id = v.sensor_id AND v.ts >= m.since
GROUP BY ALL
