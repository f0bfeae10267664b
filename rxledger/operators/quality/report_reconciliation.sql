WITH lines AS MATERIALIZED (
    SELECT row_number() OVER () AS line, sale_id, medicine_id, batch_no, sold_quantity,
           selling_price::DECIMAL(24, 2) * sold_quantity AS gross
    FROM pharmacy_sale_item
),
matched AS (
    SELECT 'raw' AS basis, lines.* FROM lines
    UNION ALL
    SELECT 'top_sellers', lines.* FROM lines JOIN medicine USING (medicine_id)
    UNION ALL
    SELECT 'monthly', lines.*
    FROM lines JOIN medicine USING (medicine_id) JOIN pharmacy_sale USING (sale_id)
    UNION ALL
    SELECT 'margins', lines.*
    FROM lines
    JOIN medicine USING (medicine_id)
    LEFT JOIN purchase_stock USING (medicine_id, batch_no)
    UNION ALL
    SELECT 'discounts', lines.*
    FROM lines
    LEFT JOIN medicine USING (medicine_id)
    LEFT JOIN purchase_stock USING (medicine_id, batch_no)
)
SELECT basis,
       count(line) AS row_count,
       (SELECT count(*) FROM lines) - count(DISTINCT line) AS dropped_lines,
       count(line) - count(DISTINCT line) AS surplus_rows,
       coalesce(sum(sold_quantity), 0)::BIGINT AS units,
       coalesce(sum(gross), 0)::DOUBLE AS gross_value
FROM unnest(['raw', 'top_sellers', 'monthly', 'margins', 'discounts']) AS bases (basis)
LEFT JOIN matched USING (basis)
GROUP BY basis
