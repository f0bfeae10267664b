-- Every pairing of a sale line with a header and a catalogue row.
SELECT line.medicine_id,
       sale_datetime,
       CAST(date_trunc('month', sale_datetime) AS DATE) AS month_start,
       customer_type,
       payment_mode,
       sold_quantity,
       gst_percentage AS rate,
       CAST(selling_price AS DECIMAL(24, 2)) * sold_quantity AS gross,
       discount_amount AS discount,
       gross * rate * 0.01 AS tax
FROM pharmacy_sale_item AS line
JOIN medicine USING (medicine_id)
JOIN pharmacy_sale USING (sale_id)
