SELECT *
FROM ({{discount_impact}})
ORDER BY avg_discount_pct DESC, medicine_id NULLS LAST, name
LIMIT 20
