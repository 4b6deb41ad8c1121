-- uses: priced_values
WITH priced AS (
    SELECT * REPLACE (date_trunc('month', local_day)::DATE AS month), hour(local_ts::TIMESTAMP)::INTEGER AS hour
    FROM priced_values
)
SELECT CASE WHEN grouping(type) = 0 THEN 'daily_cost_by_band'
            WHEN grouping(device) = 0 THEN 'monthly_cost_by_device'
            WHEN grouping(location) = 0 THEN 'monthly_cost_by_room'
            ELSE 'hourly_profile' END AS extract,
       state, month, local_day, hour, type, device, location,
       count(DISTINCT loc_id) AS hub_count, sum(kwh) AS kwh, sum(cost::DECIMAL(18, 4))::DECIMAL(20, 4) AS cost_cents
FROM priced
GROUP BY state, GROUPING SETS ((local_day, type), (month, device), (month, location), (month, hour))
