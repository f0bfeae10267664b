SELECT medicine_id,
       DATE '2025-12-01' + 7 * (week - 52) AS week_start,
       greatest(intercept + slope * week, 0) AS forecast_qty,
       greatest(sum(forecast_qty) OVER (PARTITION BY medicine_id ORDER BY week) - stock, 0)
       AS units_to_order
FROM (SELECT *, unnest([52, 53, 54, 55]) AS week FROM ({{demand_and_stock}}))
