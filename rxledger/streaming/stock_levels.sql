SELECT medicine_id,
       batch_no,
       coalesce(sum(purchase_quantity), 0)::BIGINT AS purchased_qty,
       coalesce(sum(sold_quantity), 0)::BIGINT AS sold_qty,
       purchased_qty - sold_qty AS on_hand
FROM (FROM purchase_stock UNION ALL BY NAME FROM pharmacy_sale_item)
GROUP BY medicine_id, batch_no
