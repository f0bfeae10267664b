SELECT * FROM pharmacy_sale_item ORDER BY ALL NULLS LAST LIMIT 5
