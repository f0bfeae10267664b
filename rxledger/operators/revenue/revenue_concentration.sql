SELECT (row_number() OVER ranking)::INTEGER AS revenue_rank,
       medicine_id,
       name,
       net::DOUBLE AS total_net_revenue,
       100 * net::DOUBLE / nullif(sum(net) OVER (), 0) AS share_pct,
       100 * (sum(net) OVER ranking)::DOUBLE / nullif(sum(net) OVER (), 0) AS cumulative_share_pct
FROM ({{medicine_sales}})
WHERE net IS NOT NULL
WINDOW ranking AS (ORDER BY net DESC, medicine_id, name NULLS LAST)
QUALIFY revenue_rank <= 3
