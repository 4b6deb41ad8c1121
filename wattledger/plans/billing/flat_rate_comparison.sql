-- uses: priced_values
WITH bills AS (
    SELECT loc_id, month, state, sum(kwh) AS kwh, sum(cost::DECIMAL(18, 4))::DECIMAL(20, 4) AS hourly_cents
    FROM priced_values
    GROUP BY ALL
)
SELECT *, sum(hourly_cents) OVER market / nullif(sum(kwh) OVER market, 0) AS flat_rate, kwh * flat_rate AS flat_cents
FROM bills
WINDOW market AS (PARTITION BY state, month)
