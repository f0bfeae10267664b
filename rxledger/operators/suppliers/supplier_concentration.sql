WITH totals AS (
    SELECT supplier_id, coalesce(sum(spend), 0) AS spend, count(DISTINCT medicine_id) AS medicines
    FROM ({{valued_purchases}})
    GROUP BY supplier_id
)
SELECT supplier_id,
       spend::DOUBLE AS total_purchase_value,
       medicines AS distinct_medicines_supplied,
       (rank() OVER ranking)::INTEGER AS value_rank,
       100 * spend::DOUBLE / nullif(sum(spend) OVER (), 0) AS share_pct,
       100 * (sum(spend) OVER ranking)::DOUBLE / nullif(sum(spend) OVER (), 0)
       AS cumulative_share_pct
FROM totals
WINDOW ranking AS (ORDER BY spend DESC)
