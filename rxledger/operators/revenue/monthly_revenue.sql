SELECT month_start,
       sum(gross)::DOUBLE AS gross_revenue,
       sum(discount)::DOUBLE AS total_discount,
       sum(tax)::DOUBLE AS total_gst,
       (sum(gross) + sum(coalesce(tax, 0) - coalesce(discount, 0)))::DOUBLE AS net_revenue
FROM ({{billed_lines}})
GROUP BY month_start
ORDER BY month_start NULLS LAST
