UNPIVOT (
    SELECT (SELECT count(*) - count(medicine_id) FROM medicine) AS medicine_id_null,
           (SELECT count(*) - count(supplier_id) FROM drug_supplier) AS supplier_id_null,
           (SELECT count(*) FILTER (purchase_quantity < 0) FROM purchase_stock)
           AS negative_purchase_qty,
           (SELECT count(*) FILTER (sold_quantity < 0) FROM pharmacy_sale_item) AS negative_sell_qty
)
ON COLUMNS(*) INTO NAME check_name VALUE cnt
