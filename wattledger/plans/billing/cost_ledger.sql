-- uses: priced_values
SELECT loc_id, row_number() OVER entries AS position, epoch, local_ts, sensor_id, device, cost,
       (sum(cost::DECIMAL(18, 4)) OVER entries)::DECIMAL(20, 4) AS running_cents
FROM priced_values
WINDOW entries AS (PARTITION BY loc_id ORDER BY epoch, device NULLS LAST, sensor_id)
