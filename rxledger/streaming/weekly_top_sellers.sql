SELECT date_trunc('week', sale_datetime)::DATE AS week_start,
       (row_number() OVER (PARTITION BY week_start
                           ORDER BY sum(sold_quantity) DESC, medicine_id))::INTEGER AS sales_rank,
       medicine_id,
       sum(sold_quantity)::BIGINT AS units
FROM pharmacy_sale_item
JOIN pharmacy_sale USING (sale_id)
WHERE medicine_id IS NOT NULL AND sold_quantity IS NOT NULL AND sale_datetime IS NOT NULL
GROUP BY week_start, medicine_id
QUALIFY sales_rank <= 10
