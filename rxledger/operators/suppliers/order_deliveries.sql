SELECT *,
       (SELECT min(purchase_date) FROM purchase_stock WHERE purchase_id = placed.purchase_id)
       AS delivered_on
FROM purchase_order AS placed
