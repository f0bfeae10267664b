SELECT (SELECT sum(sold_quantity) FROM pharmacy_sale_item)::BIGINT AS total_units_sold,
       (SELECT count(*) FROM pharmacy_sale) AS total_sales_txn
