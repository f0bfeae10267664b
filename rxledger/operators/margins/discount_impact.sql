-- Dividing whole cents gives equal rates the same double, so that they tie.
SELECT medicine_id,
       coalesce(medicine.name, 'UNKNOWN') AS name,
       sum(gross)::DOUBLE AS gross_sales_value,
       sum(discount)::DOUBLE AS total_discount,
       (10000 * sum(discount))::HUGEINT / (100 * sum(gross))::HUGEINT AS avg_discount_pct,
       sum(units)::BIGINT AS total_qty_sold,
       sum(profit)::DOUBLE AS total_profit,
       (10000 * sum(profit))::HUGEINT / (100 * sum(gross))::HUGEINT AS margin_pct
FROM ({{costed_lines}})
LEFT JOIN medicine USING (medicine_id)
GROUP BY 1, 2
HAVING sum(gross) > 0
