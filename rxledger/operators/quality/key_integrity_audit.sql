SELECT 'repeated_medicine_id' AS check_name, count(medicine_id) - count(DISTINCT medicine_id) AS cnt
FROM medicine
UNION ALL
SELECT 'repeated_supplier_id', count(supplier_id) - count(DISTINCT supplier_id) FROM drug_supplier
UNION ALL
SELECT 'repeated_purchase_id', count(purchase_id) - count(DISTINCT purchase_id) FROM purchase_stock
UNION ALL
SELECT 'repeated_batch_key', count(*) - count(DISTINCT (medicine_id, batch_no))
FROM purchase_stock WHERE medicine_id IS NOT NULL AND batch_no IS NOT NULL
UNION ALL
SELECT 'repeated_sale_id', count(sale_id) - count(DISTINCT sale_id) FROM pharmacy_sale
UNION ALL
SELECT 'repeated_sale_item_id', count(sale_item_id) - count(DISTINCT sale_item_id)
FROM pharmacy_sale_item
UNION ALL
SELECT 'line_without_sale', count(*) FROM pharmacy_sale_item ANTI JOIN pharmacy_sale USING (sale_id)
UNION ALL
SELECT 'line_without_medicine', count(*)
FROM pharmacy_sale_item ANTI JOIN medicine USING (medicine_id)
UNION ALL
SELECT 'purchase_without_medicine', count(*)
FROM purchase_stock ANTI JOIN medicine USING (medicine_id)
UNION ALL
SELECT 'purchase_without_supplier', count(*)
FROM purchase_stock ANTI JOIN drug_supplier USING (supplier_id)
UNION ALL
SELECT 'sale_without_lines', count(*)
FROM pharmacy_sale ANTI JOIN pharmacy_sale_item USING (sale_id)
