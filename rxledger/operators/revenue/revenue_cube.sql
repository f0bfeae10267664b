SELECT grouping(month_start, customer_type, payment_mode)::INTEGER AS rolled_up,
       month_start,
       customer_type,
       payment_mode,
       sum(coalesce(gross, 0))::DOUBLE AS gross_revenue,
       sum(coalesce(discount, 0))::DOUBLE AS total_discount,
       sum(coalesce(tax, 0))::DOUBLE AS total_gst,
       sum(coalesce(gross, 0) - coalesce(discount, 0) + coalesce(tax, 0))::DOUBLE AS net_revenue
FROM ({{billed_lines}})
GROUP BY CUBE (month_start, customer_type, payment_mode)
HAVING count(*) > 0
