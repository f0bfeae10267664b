WITH sizes AS (
    SELECT 'medicine' AS table_name, count(*) AS row_count FROM medicine
    UNION ALL SELECT 'drug_supplier', count(*) FROM drug_supplier
    UNION ALL SELECT 'purchase_stock', count(*) FROM purchase_stock
    UNION ALL SELECT 'pharmacy_sale', count(*) FROM pharmacy_sale
    UNION ALL SELECT 'pharmacy_sale_item', count(*) FROM pharmacy_sale_item
)
SELECT table_name, row_count, string_agg(column_name, ',' ORDER BY column_index) AS column_names
FROM sizes
JOIN duckdb_columns() USING (table_name)
GROUP BY table_name, row_count
ORDER BY table_name
