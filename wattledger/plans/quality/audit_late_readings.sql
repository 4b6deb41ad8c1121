-- uses: listed_readings
WITH days AS (
    SELECT dt, count(*) AS row_count, count(delay) AS timed_rows,
           count(*) FILTER (plausible AND ts // 86400 <> dt - DATE '1970-01-01') AS misfiled,
           count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay > 86400) AS late,
           list(delay ORDER BY delay) FILTER (plausible) AS delays
    FROM (SELECT *, CASE WHEN plausible THEN landed_at - ts END AS delay FROM listed_readings)
    GROUP BY dt
)
SELECT * EXCLUDE (delays), delays[(timed_rows + 1) // 2] AS median_delay,
       delays[(99 * timed_rows + 99) // 100] AS p99_delay, delays[-1] AS max_delay
FROM days
