WITH bills AS (
    SELECT sale_id, customer_id, sale_datetime::DATE AS day
    FROM pharmacy_sale
    WHERE customer_id IS NOT NULL AND sale_datetime < DATE '2025-12-01'
)
SELECT customer_id,
       medicine_id,
       count(DISTINCT day) AS purchase_days,
       ((max(day) - min(day)) // nullif(purchase_days - 1, 0))::INTEGER AS usual_gap_days,
       max(day) AS last_purchase,
       last_purchase + usual_gap_days AS due_date
FROM bills
JOIN pharmacy_sale_item USING (sale_id)
WHERE medicine_id IS NOT NULL
GROUP BY customer_id, medicine_id
HAVING purchase_days >= 4 AND due_date - DATE '2025-12-01' BETWEEN -usual_gap_days AND 14
