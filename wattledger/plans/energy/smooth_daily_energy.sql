-- uses: daily_energy
WITH levels AS (
    SELECT *, list_reduce(list(kwh) OVER hub, lambda level, next: 0.3 * next + 0.7 * level) AS level_kwh
    FROM daily_energy
    WINDOW hub AS (PARTITION BY loc_id ORDER BY utc_day)
)
SELECT loc_id, utc_day, kwh, lag(level_kwh) OVER (PARTITION BY loc_id ORDER BY utc_day) AS expected_kwh, level_kwh,
       coalesce(kwh - 2 * expected_kwh > 1e-6, false) AS is_spike
FROM levels
