-- uses: zones
WITH tested AS (
    SELECT state,
           NOT coalesce(regexp_full_match(hash, '[0-9a-f]{16}'), false) AS bad_hash,
           NOT coalesce(tz IN (SELECT tz FROM zones), false) AS bad_zone,
           NOT coalesce(postcode BETWEEN 10000 AND 99999, false) AS bad_postcode,
           NOT coalesce(abs(lon) <= 180 AND abs(lat) <= 90 AND (lon <> 0 OR lat <> 0), false) AS bad_position,
           coalesce(lower(region) <> lower(state), false) AS region_mismatch,
           hash IS NOT NULL AND count(DISTINCT (state, tz, id)) OVER (PARTITION BY hash, landed_at) > 1 AS conflict
    FROM hub_locations
)
SELECT state, rule, count(*) AS row_count, count(*) FILTER (broken) AS failed
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (state)) INTO NAME rule VALUE broken)
GROUP BY state, rule
