-- The tariff in force for each state, month and hour, and the rate it was first delivered with.
SELECT state, year, month, left(to_time, 2) AS hour, rate, type,
       first_value(rate) OVER (PARTITION BY state, year, month, left(to_time, 2) ORDER BY landed_at, rate) AS first_rate
FROM electricity_rates
WHERE isfinite(rate)
QUALIFY row_number() OVER (
    PARTITION BY state, year, month, left(to_time, 2) ORDER BY landed_at DESC, rate DESC, type DESC) = 1
