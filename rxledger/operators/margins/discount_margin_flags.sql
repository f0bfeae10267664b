SELECT medicine_id, name, gross_sales_value, avg_discount_pct, margin_pct
FROM ({{discount_impact}})
WHERE avg_discount_pct > 5.5 AND margin_pct < 30
