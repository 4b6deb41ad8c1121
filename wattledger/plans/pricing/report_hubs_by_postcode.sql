SELECT postcode, upper(state) AS state, count(*) AS hub_count,
       row_number() OVER (ORDER BY count(*) DESC, postcode, state)::INTEGER AS position
FROM hub_locations
WHERE state IN ('or', 'ca') AND length(postcode::VARCHAR) >= 5
GROUP BY postcode, state
