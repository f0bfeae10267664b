WITH leading_supplier AS (
    SELECT *
    FROM ({{supplier_performance}})
    WHERE supplier_id IS NOT NULL AND total_purchase_value IS NOT NULL
    ORDER BY total_purchase_value DESC, supplier_id
    LIMIT 1
)
SELECT (SELECT cumulative_share_pct
        FROM ({{revenue_concentration}})
        ORDER BY revenue_rank DESC
        LIMIT 1) AS top3_share_pct,
       (SELECT count(*) FROM ({{near_expiry_batches}})) AS near_expiry_batch_count,
       (SELECT supplier_id FROM leading_supplier) AS top_supplier_id,
       (SELECT distinct_medicines_supplied FROM leading_supplier) AS top_supplier_medicines,
       (SELECT count(*) FROM ({{discount_margin_flags}})) AS flagged_medicine_count,
       (SELECT min(month_of_year) FROM ({{revenue_seasonality}}) WHERE peak_rank = 1) AS peak_month
