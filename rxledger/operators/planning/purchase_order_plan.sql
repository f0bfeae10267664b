WITH open_orders AS (
    SELECT medicine_id, sum(ordered_quantity) AS units
    FROM purchase_order
    WHERE purchase_id IS NULL AND DATE '2025-12-01' - order_date BETWEEN 1 AND 60
    GROUP BY medicine_id
),
cheapest AS (
    SELECT DISTINCT ON (medicine_id) medicine_id, supplier_id, purchase_price
    FROM purchase_stock
    WHERE supplier_id IS NOT NULL AND purchase_price IS NOT NULL
      AND DATE '2025-12-01' - purchase_date BETWEEN 1 AND 365
    ORDER BY purchase_price, supplier_id
)
SELECT medicine_id,
       ceil(6 * mean + safety_stock)::BIGINT AS target_stock,
       stock,
       coalesce(units, 0)::BIGINT AS on_order,
       target_stock - stock - on_order AS order_qty,
       supplier_id,
       purchase_price AS unit_price
FROM ({{demand_and_stock}})
LEFT JOIN open_orders USING (medicine_id)
LEFT JOIN cheapest USING (medicine_id)
WHERE order_qty > 0
