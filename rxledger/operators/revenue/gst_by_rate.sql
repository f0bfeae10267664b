WITH lines AS (
    SELECT date_trunc('month', sale_date)::DATE AS month_start,
           (SELECT max(gst_percentage) FROM medicine WHERE medicine_id = line.medicine_id) AS rate,
           selling_price::DECIMAL(24, 2) * sold_quantity AS gross
    FROM pharmacy_sale_item AS line
    LEFT JOIN ({{sale_dates}}) USING (sale_id)
)
SELECT month_start,
       rate::DOUBLE AS gst_percentage,
       coalesce(sum(gross), 0)::DOUBLE AS taxable_value,
       coalesce(sum(gross * rate * 0.01), 0)::DOUBLE AS total_gst
FROM lines
GROUP BY month_start, rate
