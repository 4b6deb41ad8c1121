-- uses: timed_readings
SELECT loc_id, DATE '1970-01-01' + (ts // 86400)::INTEGER AS utc_day, min(landed_at) AS alert_at, min(total) AS kwh_at_alert
FROM (SELECT *, sum(counted_kwh) OVER (PARTITION BY loc_id, ts // 86400 ORDER BY landed_at) AS total FROM timed_readings)
WHERE round(total, 6) >= 30
GROUP BY ALL
