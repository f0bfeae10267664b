SELECT medicine_id,
       sum(on_hand)::BIGINT AS on_hand,
       reorder_point,
       (reorder_point - sum(on_hand))::BIGINT AS shortfall
FROM ({{stock_levels}})
JOIN ({{demand_and_stock}}) USING (medicine_id)
GROUP BY medicine_id, reorder_point
HAVING shortfall >= 0
