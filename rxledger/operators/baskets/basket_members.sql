SELECT DISTINCT sale_id, medicine_id
FROM pharmacy_sale_item
WHERE sale_id IS NOT NULL AND medicine_id IS NOT NULL
