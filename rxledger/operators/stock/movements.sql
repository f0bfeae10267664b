-- Every dated purchase and sale of an identified medicine.
SELECT medicine_id, moved_at, coalesce(purchased, 0) AS purchased, coalesce(sold, 0) AS sold
FROM (
    SELECT medicine_id, purchase_date::TIMESTAMP AS moved_at, purchase_quantity::BIGINT AS purchased
    FROM purchase_stock
    UNION ALL BY NAME
    SELECT medicine_id, sale_datetime AS moved_at, sold_quantity::BIGINT AS sold
    FROM pharmacy_sale_item JOIN pharmacy_sale USING (sale_id)
)
WHERE medicine_id IS NOT NULL AND moved_at IS NOT NULL
