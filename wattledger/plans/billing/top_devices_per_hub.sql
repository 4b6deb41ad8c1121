-- uses: priced_values
WITH devices AS (
    SELECT loc_id, month, device, sum(cost::DECIMAL(18, 4))::DECIMAL(20, 4) AS cost_cents FROM priced_values GROUP BY ALL
),
shares AS (
    SELECT *, cost_cents / nullif(sum(cost_cents) OVER (PARTITION BY loc_id, month), 0) AS share FROM devices
)
SELECT loc_id, month, row_number() OVER (PARTITION BY loc_id, month ORDER BY cost_cents DESC, device)::INTEGER AS position,
       device, cost_cents, share
FROM shares
WHERE device IS NOT NULL
QUALIFY position <= 3
