SELECT medicine_id,
       batch_no,
       expiry_date,
       (expiry_date - DATE '2025-12-01')::INTEGER AS days_left,
       remaining_qty
FROM ({{batch_balances}})
WHERE days_left BETWEEN 0 AND 60 AND remaining_qty > 0
