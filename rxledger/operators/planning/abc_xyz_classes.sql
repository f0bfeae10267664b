WITH earnings AS (
    SELECT medicine_id, sum(selling_price::DECIMAL(24, 2) * sold_quantity) AS gross
    FROM pharmacy_sale_item JOIN pharmacy_sale USING (sale_id)
    WHERE DATE '2025-12-01' - sale_datetime::DATE BETWEEN 1 AND 364
    GROUP BY medicine_id
),
ranked AS (
    SELECT medicine_id, gross, sd / mean AS variation,
           sum(gross) OVER () AS overall,
           overall - sum(gross) OVER (ORDER BY gross) AS ahead
    FROM earnings
    JOIN ({{demand_and_stock}}) USING (medicine_id)
    WHERE gross > 0 AND mean > 0
)
SELECT medicine_id,
       gross::DOUBLE AS gross_revenue,
       variation,
       CASE WHEN ahead < 0.8 * overall THEN 'A' WHEN ahead < 0.95 * overall THEN 'B' ELSE 'C' END
       AS value_class,
       CASE WHEN variation <= 0.5 THEN 'X' WHEN variation <= 1 THEN 'Y' ELSE 'Z' END
       AS variation_class
FROM ranked
