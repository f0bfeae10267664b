SELECT medicine_id, name, net::DOUBLE AS total_net_revenue
FROM ({{medicine_sales}})
ORDER BY net DESC NULLS FIRST, medicine_id, name NULLS LAST
LIMIT 10
