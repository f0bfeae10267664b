-- Every purchased batch with the units that are left of it.
WITH bought AS (
    SELECT medicine_id,
           batch_no,
           min(purchase_date) AS first_purchase_date,
           min(expiry_date) AS expiry_date,
           avg(purchase_price)::DOUBLE AS unit_cost,
           coalesce(sum(purchase_quantity), 0)::BIGINT AS purchased_qty
    FROM purchase_stock
    WHERE medicine_id IS NOT NULL AND batch_no IS NOT NULL
    GROUP BY medicine_id, batch_no
),
sold AS (
    SELECT medicine_id, batch_no, sum(sold_quantity) AS units FROM pharmacy_sale_item GROUP BY ALL
)
SELECT bought.*, (purchased_qty - coalesce(units, 0))::BIGINT AS remaining_qty
FROM bought
LEFT JOIN sold USING (medicine_id, batch_no)
