SELECT customer_type,
       payment_mode,
       sum(gross)::DOUBLE AS gross_revenue,
       sum(discount)::DOUBLE AS total_discount,
       (sum(coalesce(tax, 0)) FILTER (gross IS NOT NULL))::DOUBLE AS total_gst,
       (sum(gross) + sum(coalesce(tax, 0) - coalesce(discount, 0)))::DOUBLE AS net_revenue
FROM ({{billed_lines}})
WHERE sale_datetime BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-06-30'
GROUP BY customer_type, payment_mode
ORDER BY net_revenue DESC NULLS FIRST
