WITH lead_times AS (
    SELECT medicine_id, count(*) AS orders, avg(delivered_on - order_date) AS days
    FROM ({{order_deliveries}})
    WHERE delivered_on >= order_date AND delivered_on < DATE '2025-12-01'
    GROUP BY medicine_id
)
SELECT medicine_id,
       coalesce(orders, 0) AS orders_measured,
       coalesce(days, 14) AS lead_days,
       1.65 * sqrt(lead_days / 7) * sd AS safety_stock,
       lead_days / 7 * mean + safety_stock AS reorder_point
FROM (SELECT medicine_id, mean, sd FROM ({{demand_and_stock}}))
LEFT JOIN lead_times USING (medicine_id)
