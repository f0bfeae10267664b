WITH spending AS (
    SELECT supplier_id, coalesce(sum(spend), 0) AS spend FROM ({{valued_purchases}}) GROUP BY ALL
),
large AS (
    SELECT supplier_id, 100 * spend::DOUBLE / nullif(sum(spend) OVER (), 0) AS share_pct
    FROM spending
    QUALIFY spend > 0
        AND sum(spend) OVER () - sum(spend) OVER (ORDER BY spend) < 0.8 * sum(spend) OVER ()
),
chain AS (
    SELECT 100 * avg((delivered_on <= promised_date)::INTEGER) AS on_time,
           100 * coalesce(sum(returned_quantity), 0) / nullif(sum(ordered_quantity), 0) AS returned
    FROM ({{order_deliveries}})
    WHERE supplier_id IS NOT NULL AND delivered_on IS NOT NULL
),
flagged AS (
    SELECT *,
           coalesce(on_time_pct < (SELECT on_time FROM chain), false) AS often_late,
           coalesce(return_pct > (SELECT returned FROM chain), false) AS high_returns
    FROM ({{supplier_delivery_scorecard}})
    JOIN large USING (supplier_id)
)
SELECT supplier_id,
       (SELECT coalesce(min(supplier_name), 'UNKNOWN') FROM drug_supplier
        WHERE supplier_id = flagged.supplier_id) AS supplier_name,
       (row_number() OVER (ORDER BY total_purchase_value DESC, supplier_id))::INTEGER AS priority,
       total_purchase_value, share_pct, on_time_pct, return_pct, often_late, high_returns,
       (SELECT coalesce(sum(possible_saving), 0) FROM ({{supplier_price_gaps}})
        WHERE supplier_id = flagged.supplier_id) AS possible_saving,
       (SELECT count(*) FROM ({{medicine_sourcing_risk}})
        WHERE supplier_count = 1 AND top_supplier_id = flagged.supplier_id) AS sole_source_medicines
FROM flagged
WHERE often_late OR high_returns
