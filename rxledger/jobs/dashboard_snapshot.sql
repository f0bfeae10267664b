WITH names AS (
    SELECT medicine_id, coalesce(min(name), 'UNKNOWN') AS name
    FROM medicine
    WHERE medicine_id IS NOT NULL
    GROUP BY medicine_id
),
sold AS (SELECT medicine_id, sum(sold_quantity) AS units FROM pharmacy_sale_item GROUP BY ALL),
expiring AS (
    SELECT medicine_id, sum(remaining_qty) AS remaining, min(expiry_date) AS next_expiry
    FROM ({{near_expiry_batches}})
    GROUP BY medicine_id
)
SELECT medicine_id,
       name,
       coalesce(units, 0)::BIGINT AS units_sold,
       rank() OVER (ORDER BY units_sold DESC) AS sales_rank,
       coalesce(remaining, 0)::BIGINT AS near_expiry_units,
       next_expiry,
       shortfall IS NOT NULL AS low_stock,
       shortfall
FROM names
LEFT JOIN sold USING (medicine_id)
LEFT JOIN expiring USING (medicine_id)
LEFT JOIN ({{low_stock_alerts}}) USING (medicine_id)
