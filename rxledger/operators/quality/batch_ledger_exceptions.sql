SELECT medicine_id,
       batch_no,
       purchased_qty,
       coalesce(sum(sold_quantity), 0)::BIGINT AS sold_qty,
       greatest(sold_qty - purchased_qty, 0) AS oversold_qty,
       count(*) FILTER (sale_date < first_purchase_date) AS lines_before_purchase,
       count(*) FILTER (sale_date > expiry_date) AS lines_after_expiry
FROM ({{batch_balances}})
LEFT JOIN pharmacy_sale_item USING (medicine_id, batch_no)
LEFT JOIN ({{sale_dates}}) USING (sale_id)
GROUP BY medicine_id, batch_no, purchased_qty
HAVING oversold_qty > 0 OR lines_before_purchase > 0 OR lines_after_expiry > 0
