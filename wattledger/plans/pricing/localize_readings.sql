-- uses: listed_readings, zones
WITH located AS (
    SELECT r.loc_id, r.ts, r.dt, l.state, l.tz,
           CASE WHEN plausible THEN timezone(zones.tz, to_timestamp(r.ts)) END AS local_time
    FROM listed_readings r LEFT JOIN hub_locations l ON l.hash = r.loc_id LEFT JOIN zones ON zones.tz = l.tz
)
SELECT loc_id, ts, dt, state, tz, strftime(local_time, '%Y-%m-%d %H:%M:%S') AS local_ts,
       (epoch(local_time) - ts)::INTEGER AS offset_seconds
FROM located
