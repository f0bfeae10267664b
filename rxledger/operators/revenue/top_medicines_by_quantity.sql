SELECT medicine_id, name, units AS total_qty_sold
FROM ({{medicine_sales}})
ORDER BY units DESC NULLS FIRST, medicine_id, name NULLS LAST
LIMIT 10
