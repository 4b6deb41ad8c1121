-- uses: dated_requests
SELECT request_id, loc_id, count(*) AS late_readings, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM dated_requests JOIN hub_readings USING (loc_id)
WHERE dt BETWEEN date_from AND date_to AND landed_at - requested_at BETWEEN 1 AND 604800
GROUP BY ALL
