-- uses: latest_values
WITH hours AS (SELECT loc_id, ts // 3600 AS hour, sum(kwh) AS kwh FROM latest_values GROUP BY ALL),
gaps AS (
    SELECT *, lead(hour) OVER hub - hour AS steps, lead(kwh) OVER hub AS next_kwh
    FROM hours
    WINDOW hub AS (PARTITION BY loc_id ORDER BY hour)
)
SELECT loc_id, hour * 3600 AS hour_start, kwh, false AS filled FROM hours
UNION ALL
SELECT loc_id, (hour + step) * 3600, kwh + (next_kwh - kwh) * step / steps, true
FROM gaps JOIN generate_series(1, 6) AS missing(step) ON step < steps AND steps <= 7
