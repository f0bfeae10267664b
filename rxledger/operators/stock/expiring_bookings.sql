WITH bookings AS (
    SELECT booking.*,
           coalesce(name, 'UNKNOWN') AS medicine_name,
           (SELECT coalesce(sum(sold_quantity), 0)
            FROM pharmacy_sale_item AS line
            WHERE line.medicine_id = booking.medicine_id AND line.batch_no = booking.batch_no)
           AS batch_sales
    FROM purchase_stock AS booking
    LEFT JOIN medicine USING (medicine_id)
    WHERE expiry_date - DATE '2025-12-01' BETWEEN 0 AND 60
)
SELECT batch_no,
       medicine_id,
       medicine_name,
       expiry_date,
       purchase_quantity AS purchased_qty,
       sum(batch_sales)::BIGINT AS sold_qty,
       purchase_quantity - sold_qty AS remaining_qty,
       avg(purchase_price)::DOUBLE AS unit_cost
FROM bookings
GROUP BY 1, 2, 3, 4, 5
HAVING remaining_qty > 0
