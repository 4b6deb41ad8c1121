-- uses: local_hub_hours
SELECT state, local_day, hour AS peak_hour, kwh AS peak_kwh, hubs AS peak_hubs,
       sum(kwh) OVER (PARTITION BY state, local_day) AS day_kwh, day_kwh / nullif(24 * kwh, 0) AS load_factor
FROM (SELECT state, local_day, hour, sum(kwh) AS kwh, count(DISTINCT loc_id) AS hubs FROM local_hub_hours GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY state, local_day ORDER BY round(kwh, 6) DESC, hour) = 1
