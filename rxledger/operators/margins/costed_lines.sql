-- Every sale line, once per purchase of its batch or once without any.
SELECT medicine_id,
       sale_id,
       sold_quantity AS units,
       CAST(selling_price AS DECIMAL(24, 2)) AS price,
       purchase_price AS cost,
       price * units AS gross,
       coalesce(discount_amount, 0) AS discount,
       (price - coalesce(cost, 0)) * units AS profit
FROM pharmacy_sale_item
LEFT JOIN purchase_stock USING (medicine_id, batch_no)
