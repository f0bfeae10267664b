WITH movers AS (
    SELECT medicine_id
    FROM pharmacy_sale_item SEMI JOIN medicine USING (medicine_id)
    WHERE sold_quantity IS NOT NULL
    GROUP BY medicine_id
    ORDER BY sum(sold_quantity) DESC, medicine_id
    LIMIT 10
)
SELECT medicine_id,
       coalesce(mean, 0) AS avg_weekly_demand,
       coalesce(sd, 0) AS sd_weekly_demand,
       coalesce(safety_stock, 0) AS safety_stock,
       coalesce(reorder_point, 0) AS reorder_point
FROM movers
LEFT JOIN ({{demand_and_stock}}) USING (medicine_id)
