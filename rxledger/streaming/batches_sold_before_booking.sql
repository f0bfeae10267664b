WITH bookings AS (
    SELECT medicine_id, batch_no, min(loaded_at) AS resolved_at FROM purchase_stock GROUP BY ALL
)
SELECT medicine_id,
       batch_no,
       count(*) AS line_count,
       coalesce(sum(sold_quantity), 0)::BIGINT AS units,
       min(loaded_at) AS first_seen,
       resolved_at
FROM pharmacy_sale_item
LEFT JOIN bookings USING (medicine_id, batch_no)
WHERE (resolved_at <= loaded_at) IS NOT TRUE
GROUP BY medicine_id, batch_no, resolved_at
