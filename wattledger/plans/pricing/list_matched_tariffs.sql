-- uses: price_usage
SELECT state, 2019 AS year, hour(ts::TIMESTAMP)::INTEGER AS hour, type, cents_per_kwh, count(*) AS cost_rows
FROM price_usage
GROUP BY ALL
