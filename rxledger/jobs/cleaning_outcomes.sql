WITH medicines AS (
    SELECT *,
           CASE
               WHEN medicine_id IS NULL THEN 'no_id'
               WHEN row_number() OVER (PARTITION BY medicine_id ORDER BY
                    name DESC, gst_percentage DESC, category DESC) > 1
               THEN 'superseded'
               ELSE 'kept'
           END AS outcome
    FROM medicine
),
suppliers AS (
    SELECT *,
           CASE
               WHEN supplier_id IS NULL THEN 'no_id'
               WHEN row_number() OVER (PARTITION BY supplier_id ORDER BY
                    supplier_name DESC) > 1
               THEN 'superseded'
               ELSE 'kept'
           END AS outcome
    FROM drug_supplier
),
purchases AS (
    SELECT *,
           CASE
               WHEN purchase_id IS NULL THEN 'no_id'
               WHEN row_number() OVER (PARTITION BY purchase_id ORDER BY
                    loaded_at DESC, medicine_id DESC, supplier_id DESC, batch_no DESC,
                    purchase_date DESC, expiry_date DESC, purchase_quantity DESC,
                    purchase_price DESC) > 1
               THEN 'superseded'
               WHEN purchase_quantity < 0 THEN 'negative_quantity'
               ELSE 'kept'
           END AS outcome
    FROM purchase_stock
),
sales AS (
    SELECT *,
           CASE
               WHEN sale_id IS NULL THEN 'no_id'
               WHEN row_number() OVER (PARTITION BY sale_id ORDER BY
                    loaded_at DESC, sale_datetime DESC, customer_type DESC, payment_mode
                    DESC, customer_id DESC) > 1
               THEN 'superseded'
               ELSE 'kept'
           END AS outcome
    FROM pharmacy_sale
),
lines AS (
    SELECT *,
           CASE
               WHEN sale_item_id IS NULL THEN 'no_id'
               WHEN row_number() OVER (PARTITION BY sale_item_id ORDER BY
                    loaded_at DESC, sale_id DESC, medicine_id DESC, batch_no DESC,
                    sold_quantity DESC, selling_price DESC, discount_amount DESC,
                    is_returned DESC) > 1
               THEN 'superseded'
               WHEN sold_quantity < 0 THEN 'negative_quantity'
               ELSE 'kept'
           END AS outcome
    FROM pharmacy_sale_item
),
batches AS (
    SELECT medicine_id, upper(regexp_replace(batch_no, '[^A-Za-z0-9]', '', 'g')) AS spelling,
           list(DISTINCT batch_no) AS numbers
    FROM purchases
    WHERE outcome = 'kept'
    GROUP BY ALL
),
matched AS (
    SELECT sale_item_id,
           CASE
               WHEN outcome <> 'kept' THEN outcome
               WHEN (sale_id IN (SELECT sale_id FROM sales)
                     AND lines.medicine_id IN (SELECT medicine_id FROM medicines)) IS NOT TRUE
               THEN 'orphan'
               WHEN list_contains(numbers, batch_no) THEN 'kept'
               WHEN len(numbers) = 1 AND spelling <> '' THEN 'repaired'
               ELSE 'unmatched'
           END AS finding,
           sold_quantity, batch_no, numbers
    FROM lines
    LEFT JOIN batches ON batches.medicine_id = lines.medicine_id
                     AND spelling = upper(regexp_replace(batch_no, '[^A-Za-z0-9]', '', 'g'))
)
SELECT 'purchase_stock' AS table_name, purchase_id AS row_id, outcome,
       purchase_quantity AS quantity, batch_no
FROM purchases
UNION ALL SELECT 'medicine', medicine_id, outcome, NULL, NULL FROM medicines
UNION ALL SELECT 'drug_supplier', supplier_id, outcome, NULL, NULL FROM suppliers
UNION ALL SELECT 'pharmacy_sale', sale_id, outcome, NULL, NULL FROM sales
UNION ALL SELECT 'pharmacy_sale_item', sale_item_id, finding, sold_quantity,
                 if(finding = 'repaired', numbers[1], batch_no)
FROM matched
