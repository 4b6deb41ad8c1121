-- uses: daily_energy, homes
WITH hubs AS (
    SELECT loc_id, state, postcode, avg(kwh) AS daily_kwh
    FROM daily_energy JOIN homes USING (loc_id)
    WHERE postcode IS NOT NULL
    GROUP BY ALL
)
SELECT hub.*, count(*) AS peer_count, median(peer.daily_kwh) AS peer_median,
       1 + count(*) FILTER (peer.daily_kwh - hub.daily_kwh > 1e-9) AS usage_rank
FROM hubs hub JOIN hubs peer USING (state, postcode)
GROUP BY ALL
