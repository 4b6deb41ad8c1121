-- uses: priced_values, latest_tariffs
WITH cheapest AS (
    SELECT state, printf('%d-%02d', year, month) AS month, min(rate) AS rate
    FROM latest_tariffs
    WHERE regexp_full_match(hour, '[01][0-9]|2[0-3]')
    GROUP BY ALL
),
shifted AS (
    SELECT loc_id, device, kwh, cost, sign(kwh * rate) * floor(abs(kwh * rate) * 10000 + 0.5) / 10000 AS shifted_cost
    FROM priced_values JOIN cheapest USING (state, month)
    WHERE type = 'peak'
)
SELECT loc_id, device, sum(kwh) AS peak_kwh, sum(cost::DECIMAL(18, 4))::DECIMAL(20, 4) AS peak_cents,
       sum(shifted_cost::DECIMAL(18, 4))::DECIMAL(20, 4) AS shifted_cents,
       (peak_cents - shifted_cents)::DECIMAL(20, 4) AS saving_cents
FROM shifted
GROUP BY loc_id, device
