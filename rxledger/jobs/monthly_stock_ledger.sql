WITH months AS (
    SELECT medicine_id,
           date_trunc('month', moved_at)::DATE AS month_start,
           sum(purchased)::BIGINT AS purchased_qty,
           sum(sold)::BIGINT AS sold_qty,
           sum(purchased_qty - sold_qty) OVER (PARTITION BY medicine_id ORDER BY month_start)
           AS balance
    FROM ({{movements}})
    GROUP BY medicine_id, month_start
)
SELECT medicine_id,
       month_start,
       (balance - purchased_qty + sold_qty)::BIGINT AS opening_stock,
       purchased_qty,
       sold_qty,
       balance::BIGINT AS closing_stock
FROM months
