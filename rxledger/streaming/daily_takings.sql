SELECT sale_datetime::DATE AS sale_date,
       payment_mode,
       count(*) AS line_count,
       coalesce(sum(selling_price::DECIMAL(24, 2) * sold_quantity), 0)::DOUBLE AS gross_revenue,
       coalesce(sum(discount_amount), 0)::DOUBLE AS total_discount
FROM pharmacy_sale_item AS line
JOIN pharmacy_sale AS bill USING (sale_id)
WHERE bill.loaded_at BETWEEN line.loaded_at - INTERVAL 168 HOUR
                         AND line.loaded_at + INTERVAL 168 HOUR
GROUP BY sale_date, payment_mode
