-- uses: local_hub_hours
SELECT state, isodow(local_day) >= 6 AS weekend, hour, count(*) AS hub_hours, avg(kwh) AS mean_kwh,
       quantile_cont(kwh, 0.5) AS median_kwh, quantile_cont(kwh, 0.9) AS p90_kwh
FROM local_hub_hours
GROUP BY ALL
