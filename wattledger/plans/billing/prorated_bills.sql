-- Each interval is cut into minutes, and each minute priced at its own local hour.
-- uses: latest_readings, zoned_homes, latest_tariffs
WITH billed AS (
    SELECT r.*, strftime(local_time, '%Y-%m') AS bill, rate AS billed_rate
    FROM (
        SELECT loc_id, state, tz, ts, counted_kwh, timezone(tz, to_timestamp(ts)) AS local_time,
               lag(ts) OVER (PARTITION BY loc_id ORDER BY ts) AS since
        FROM latest_readings JOIN zoned_homes USING (loc_id)
    ) r
    JOIN latest_tariffs t
      ON t.state = r.state AND t.year = year(local_time) AND t.month = month(local_time)
     AND t.hour = strftime(local_time, '%H')
    WHERE ts - since BETWEEN 60 AND 7200 AND counted_kwh IS NOT NULL
),
minutes AS (
    SELECT loc_id, state, bill, billed_rate, timezone(tz, to_timestamp(minute)) AS used_at,
           counted_kwh * (least(minute + 60, ts) - greatest(minute, since)) / (ts - since) AS used_kwh
    FROM (SELECT *, unnest(range(since // 60 * 60, ts, 60)) AS minute FROM billed)
)
SELECT loc_id, bill AS month, sum(used_kwh) AS kwh,
       coalesce(sum(used_kwh) FILTER (rate <> billed_rate), 0) AS moved_kwh,
       sum(used_kwh * billed_rate) AS billed_cents, sum(used_kwh * coalesce(rate, billed_rate)) AS prorated_cents
FROM minutes m
LEFT JOIN latest_tariffs t
  ON t.state = m.state AND t.year = year(used_at) AND t.month = month(used_at) AND t.hour = strftime(used_at, '%H')
GROUP BY loc_id, bill
