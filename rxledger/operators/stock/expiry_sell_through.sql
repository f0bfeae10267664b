-- Walks through each medicine's batches one at a time.
WITH RECURSIVE pace AS (
    SELECT medicine_id, sum(sold_quantity) AS units
    FROM pharmacy_sale_item JOIN pharmacy_sale USING (sale_id)
    WHERE DATE '2025-12-01' - sale_datetime::DATE BETWEEN 1 AND 364
    GROUP BY medicine_id
),
queue AS MATERIALIZED (
    SELECT medicine_id, batch_no, expiry_date, remaining_qty,
           (greatest(coalesce(units, 0), 0) * (expiry_date - DATE '2025-11-30') // 364)::BIGINT
           AS demand,
           row_number() OVER (PARTITION BY medicine_id ORDER BY expiry_date, batch_no) AS place
    FROM ({{batch_balances}})
    LEFT JOIN pace USING (medicine_id)
    WHERE remaining_qty > 0 AND expiry_date >= DATE '2025-12-01'
),
walk (medicine_id, place, sold, sold_before) AS (
    SELECT DISTINCT medicine_id, 0::BIGINT, 0::BIGINT, 0::BIGINT FROM queue
    UNION ALL
    SELECT queue.medicine_id,
           queue.place,
           least(remaining_qty, demand - sold_before - sold),
           sold_before + sold
    FROM walk
    JOIN queue ON queue.medicine_id = walk.medicine_id AND queue.place = walk.place + 1
)
SELECT medicine_id, batch_no, expiry_date, remaining_qty,
       sold AS projected_sold,
       remaining_qty - sold AS projected_waste
FROM queue
JOIN walk USING (medicine_id, place)
