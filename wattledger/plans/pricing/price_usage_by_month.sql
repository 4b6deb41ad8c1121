-- uses: priced_values
SELECT loc_id, epoch, sensor_id, local_ts, device, location, type, kwh, cents_per_kwh, cost, state
FROM priced_values
