WITH lines AS (
    SELECT sale_item_id, sale_id, medicine_id, batch_no, sold_quantity, selling_price
    FROM pharmacy_sale_item
)
SELECT lines.* FROM lines ANTI JOIN purchase_stock USING (medicine_id, batch_no)
UNION ALL
SELECT lines.* FROM lines JOIN purchase_stock USING (medicine_id, batch_no)
WHERE purchase_id IS NULL
