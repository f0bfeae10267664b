SELECT medicine_id,
       CASE
           WHEN expiry_date > DATE '2025-12-01' + 180 THEN 'long'
           WHEN expiry_date > DATE '2025-12-01' + 60 THEN 'medium'
           WHEN expiry_date >= DATE '2025-12-01' THEN 'short'
           WHEN expiry_date IS NOT NULL THEN 'expired'
           ELSE 'unknown'
       END AS shelf_life,
       count(*) AS batch_count,
       sum(remaining_qty)::BIGINT AS units,
       coalesce(sum(remaining_qty * unit_cost), 0) AS value_at_cost
FROM ({{batch_balances}})
WHERE remaining_qty > 0
GROUP BY medicine_id, shelf_life
