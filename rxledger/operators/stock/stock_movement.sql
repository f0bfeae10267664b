WITH balances AS (
    SELECT medicine_id,
           sum(purchased - sold) FILTER (moved_at < TIMESTAMP '2025-01-01') AS opening,
           sum(purchased) FILTER (moved_at >= TIMESTAMP '2025-01-01') AS inflow,
           sum(sold) FILTER (moved_at >= TIMESTAMP '2025-01-01') AS outflow,
           sum(purchased - sold) AS closing
    FROM ({{movements}})
    WHERE moved_at <= TIMESTAMP '2025-06-30'
    GROUP BY medicine_id
)
SELECT medicine_id,
       name,
       coalesce(opening, 0)::BIGINT AS opening_stock,
       coalesce(inflow, 0)::BIGINT AS purchases_during_period,
       coalesce(outflow, 0)::BIGINT AS sales_during_period,
       coalesce(closing, 0)::BIGINT AS closing_stock
FROM medicine
LEFT JOIN balances USING (medicine_id)
ORDER BY name NULLS LAST
