-- IANA time-zone names. DuckDB also lists some aliases that IANA does not have.
SELECT name AS tz
FROM pg_timezone_names()
WHERE name NOT LIKE 'SystemV/%'
  AND (length(name) <> 3 OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROK', 'UCT', 'UTC', 'WET'))
