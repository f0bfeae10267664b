SELECT medicine_id, stock, reorder_point, reorder_point - stock AS shortfall
FROM ({{demand_and_stock}})
WHERE stock <= reorder_point
