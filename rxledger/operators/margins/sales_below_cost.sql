WITH lines AS (
    SELECT medicine_id,
           sold_quantity,
           round((unit_cost - selling_price) * sold_quantity, 6) AS loss_at_full_price,
           (unit_cost - selling_price) * sold_quantity + coalesce(discount_amount, 0) AS loss
    FROM pharmacy_sale_item
    JOIN ({{batch_balances}}) USING (medicine_id, batch_no)
    WHERE sold_quantity > 0
)
SELECT medicine_id,
       count(*) AS line_count,
       count(*) FILTER (loss_at_full_price <= 0) AS discount_driven_lines,
       sum(sold_quantity)::BIGINT AS units,
       sum(loss) AS loss
FROM lines
WHERE round(loss, 6) > 0
GROUP BY medicine_id
