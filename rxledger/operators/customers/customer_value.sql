SELECT customer_id,
       (DATE '2025-12-01' - max(sale_datetime)::DATE)::INTEGER AS recency_days,
       count(DISTINCT sale_id) AS sale_count,
       greatest(coalesce(sum(selling_price::DECIMAL(24, 2) * sold_quantity), 0), 0)::DOUBLE AS spend
FROM pharmacy_sale
LEFT JOIN pharmacy_sale_item USING (sale_id)
WHERE customer_id IS NOT NULL AND sale_datetime < DATE '2025-12-01'
GROUP BY customer_id
