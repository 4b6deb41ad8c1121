-- uses: price_usage
SELECT loc_id, ts, device, location, type, cost, rank() OVER (PARTITION BY loc_id ORDER BY ts) AS position
FROM price_usage
WHERE device = 'Clothes Washer'
  AND ts::TIMESTAMP BETWEEN TIMESTAMP '2019-12-21 08:45:00' AND TIMESTAMP '2019-12-21 09:15:00'
