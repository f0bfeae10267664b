WITH pace AS (
    SELECT medicine_id, sum(sold) AS sold
    FROM ({{movements}})
    WHERE DATE '2025-12-01' - moved_at::DATE BETWEEN 1 AND 364
    GROUP BY medicine_id
)
SELECT medicine_id,
       sum(remaining_qty)::BIGINT AS units,
       coalesce(sum(remaining_qty * unit_cost), 0) AS value_at_cost,
       greatest(coalesce(any_value(sold), 0), 0)::BIGINT AS yearly_units,
       364 * units / nullif(yearly_units, 0) AS days_of_cover,
       units - (180 * yearly_units + 363) // 364 AS excess_units
FROM ({{batch_balances}})
LEFT JOIN pace USING (medicine_id)
WHERE remaining_qty > 0 AND expiry_date >= DATE '2025-12-01'
GROUP BY medicine_id
HAVING excess_units > 0
