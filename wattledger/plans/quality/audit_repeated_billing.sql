-- uses: price_usage, priced_deliveries, numbered_deliveries
WITH last_in_range AS (
    SELECT loc_id, epoch, max(delivery) AS delivery
    FROM numbered_deliveries
    WHERE dt BETWEEN DATE '2019-12-21' AND DATE '2019-12-22'
    GROUP BY ALL
),
both_sides AS (
    SELECT loc_id, cost, true AS is_billed FROM price_usage
    UNION ALL
    SELECT loc_id, cost, false FROM priced_deliveries JOIN last_in_range USING (loc_id, epoch, delivery)
)
SELECT loc_id, count(*) FILTER (is_billed) AS billed_rows, count(*) FILTER (NOT is_billed) AS due_rows,
       coalesce(sum(cost::DECIMAL(18, 4)) FILTER (is_billed), 0)::DECIMAL(20, 4) AS billed_cents,
       coalesce(sum(cost::DECIMAL(18, 4)) FILTER (NOT is_billed), 0)::DECIMAL(20, 4) AS due_cents,
       (billed_cents - due_cents)::DECIMAL(20, 4) AS excess_cents
FROM both_sides
GROUP BY loc_id
