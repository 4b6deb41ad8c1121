-- uses: priced_deliveries
SELECT loc_id, local_day, count(*) AS value_count, sum(kwh) AS kwh, sum(cost::DECIMAL(18, 4))::DECIMAL(20, 4) AS cost_cents
FROM priced_deliveries
GROUP BY ALL
