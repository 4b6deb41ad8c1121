-- Each hub's present home. DuckDB sorts nulls last, which makes them lowest here.
SELECT hash AS loc_id, state, tz, postcode, lon, lat
FROM hub_locations
WHERE hash IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY hash ORDER BY landed_at DESC, state DESC, tz DESC, postcode DESC, lon DESC, lat DESC) = 1
