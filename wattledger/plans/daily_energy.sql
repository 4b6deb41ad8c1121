-- Each hub's energy per UTC day.
-- uses: latest_values
SELECT loc_id, DATE '1970-01-01' + (ts // 86400)::INTEGER AS utc_day, sum(kwh) AS kwh
FROM latest_values
GROUP BY ALL
