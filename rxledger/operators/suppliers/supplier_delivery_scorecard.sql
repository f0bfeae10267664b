WITH spending AS (
    SELECT supplier_id, sum(spend) AS spend FROM ({{valued_purchases}}) GROUP BY supplier_id
)
SELECT supplier_id,
       count(*) AS order_count,
       count(delivered_on) AS delivered_count,
       100 * avg((delivered_on <= promised_date)::INTEGER) AS on_time_pct,
       avg(delivered_on - order_date) FILTER (delivered_on >= order_date) AS avg_lead_days,
       100 * coalesce(sum(returned_quantity) FILTER (delivered_on IS NOT NULL), 0)
       / nullif(sum(ordered_quantity) FILTER (delivered_on IS NOT NULL), 0) AS return_pct,
       coalesce(any_value(spend), 0)::DOUBLE AS total_purchase_value
FROM ({{order_deliveries}})
LEFT JOIN spending USING (supplier_id)
WHERE supplier_id IS NOT NULL
GROUP BY supplier_id
