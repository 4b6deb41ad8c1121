-- uses: priced_values
SELECT (3 - bit_count(grouping(state, location, device)))::INTEGER AS level, state, location, device,
       count(DISTINCT loc_id) AS hub_count, sum(kwh) AS kwh, sum(cost::DECIMAL(18, 4))::DECIMAL(20, 4) AS cost_cents
FROM priced_values
GROUP BY ROLLUP (state, location, device)
HAVING count(*) > 0
