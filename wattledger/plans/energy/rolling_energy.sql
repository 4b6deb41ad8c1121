-- uses: daily_energy
SELECT today.*, sum(other.kwh) FILTER (today.utc_day - other.utc_day < 7) AS week_kwh,
       (count(*) FILTER (today.utc_day - other.utc_day < 7))::INTEGER AS week_days,
       max(other.kwh) FILTER (today.utc_day - other.utc_day = 7) AS week_ago_kwh
FROM daily_energy today
JOIN daily_energy other ON other.loc_id = today.loc_id AND today.utc_day - other.utc_day BETWEEN 0 AND 7
GROUP BY ALL
