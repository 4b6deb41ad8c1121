-- uses: readable_usage
SELECT loc_id, ts, data, dt FROM readable_usage
