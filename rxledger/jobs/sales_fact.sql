WITH rates AS (SELECT medicine_id, max(gst_percentage) AS rate FROM medicine GROUP BY medicine_id),
lines AS (
    SELECT *,
           selling_price::DECIMAL(24, 2) * sold_quantity AS amount,
           amount * coalesce(rate, 0) * 0.01 AS tax
    FROM pharmacy_sale_item
    LEFT JOIN rates USING (medicine_id)
)
SELECT sale_item_id, sale_id, medicine_id, sale_date, sold_quantity,
       amount::DOUBLE AS gross,
       tax::DOUBLE AS gst,
       (amount + tax - coalesce(discount_amount, 0))::DOUBLE AS net,
       unit_cost,
       (selling_price - coalesce(unit_cost, 0)) * sold_quantity AS profit
FROM lines
LEFT JOIN ({{sale_dates}}) USING (sale_id)
LEFT JOIN ({{batch_balances}}) USING (medicine_id, batch_no)
