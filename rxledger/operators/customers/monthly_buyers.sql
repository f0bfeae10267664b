-- The exact counts behind the estimates.
SELECT category, date_trunc('month', sale_datetime)::DATE AS month_start,
       count(DISTINCT customer_id) AS buyers
FROM pharmacy_sale_item
JOIN pharmacy_sale USING (sale_id)
JOIN medicine USING (medicine_id)
WHERE customer_id IS NOT NULL AND sale_datetime IS NOT NULL
GROUP BY category, ROLLUP (month_start)
