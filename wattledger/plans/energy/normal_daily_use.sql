-- uses: latest_values, current_mappings
WITH RECURSIVE sensor_days AS (
    SELECT device, sum(kwh) AS kwh
    FROM latest_values JOIN current_mappings USING (loc_id, sensor_id)
    WHERE device IS NOT NULL
    GROUP BY device, loc_id, sensor_id, ts // 86400
),
clipped(device, days, rounds, kept) AS (
    SELECT device, count(*), 0, list(kwh) FROM sensor_days GROUP BY device
    UNION ALL
    SELECT device, days, rounds + 1, list(kwh) FILTER (abs(kwh - mean) <= reach)
    FROM (SELECT device, days, rounds, kwh, avg(kwh) OVER kind AS mean, 3 * stddev_pop(kwh) OVER kind + 1e-6 AS reach
          FROM (SELECT device, days, rounds, unnest(kept) AS kwh FROM clipped)
          WINDOW kind AS (PARTITION BY device))
    GROUP BY device, days, rounds
    HAVING bool_or(abs(kwh - mean) > reach)
)
SELECT device, days, len(kept) AS kept_days, rounds, list_avg(kept) AS mean_kwh,
       list_min(kept) AS low_kwh, list_max(kept) AS high_kwh
FROM clipped
QUALIFY rounds = max(rounds) OVER (PARTITION BY device)
