WITH latest AS (
    SELECT DISTINCT ON (medicine_id) medicine_id, supplier_id
    FROM purchase_stock
    WHERE supplier_id IS NOT NULL AND purchase_date < DATE '2025-12-01'
    ORDER BY purchase_date DESC, supplier_id
)
SELECT supplier_id,
       count(*) AS medicine_count,
       sum(shortfall)::BIGINT AS total_shortfall,
       string_agg(medicine_id || ':' || shortfall, ',' ORDER BY medicine_id) AS items
FROM ({{low_stock_alerts}})
LEFT JOIN latest USING (medicine_id)
GROUP BY supplier_id
