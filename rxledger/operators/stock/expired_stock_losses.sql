SELECT date_trunc('month', expiry_date)::DATE AS expiry_month,
       count(*) AS batch_count,
       sum(remaining_qty)::BIGINT AS units_lost,
       coalesce(sum(remaining_qty * unit_cost), 0) AS value_lost,
       coalesce(sum(remaining_qty) FILTER (unit_cost IS NULL), 0)::BIGINT AS uncosted_units
FROM ({{batch_balances}})
WHERE expiry_date < DATE '2025-12-01' AND remaining_qty > 0
GROUP BY expiry_month
