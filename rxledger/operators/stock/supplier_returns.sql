WITH origins AS (
    SELECT medicine_id,
           batch_no,
           first(supplier_id ORDER BY purchase_date NULLS LAST, supplier_id)
           FILTER (supplier_id IS NOT NULL) AS supplier_id,
           avg(purchase_price)::DOUBLE AS unit_cost
    FROM purchase_stock
    GROUP BY medicine_id, batch_no
)
SELECT supplier_id, medicine_id, batch_no, expiry_date,
       projected_waste AS return_qty,
       coalesce(projected_waste * unit_cost, 0) AS credit_value
FROM ({{expiry_sell_through}})
JOIN origins USING (medicine_id, batch_no)
WHERE projected_waste > 0 AND expiry_date <= DATE '2025-12-01' + 60
