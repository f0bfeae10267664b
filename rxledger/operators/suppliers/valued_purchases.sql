SELECT *, CAST(purchase_price AS DECIMAL(24, 2)) * purchase_quantity AS spend FROM purchase_stock
