WITH margins AS (
    SELECT medicine_id,
           (10000 * sum(profit))::HUGEINT / nullif(100 * sum(gross), 0)::HUGEINT AS margin_pct
    FROM ({{costed_lines}})
    GROUP BY medicine_id
)
SELECT *,
       row_number() OVER (ORDER BY margin_pct DESC NULLS LAST, expiry_date, medicine_id, batch_no)
       AS priority
FROM ({{expiring_batches}})
LEFT JOIN margins USING (medicine_id)
