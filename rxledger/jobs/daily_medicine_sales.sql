SELECT sale_datetime::DATE AS sale_date,
       medicine_id,
       count(*) AS line_count,
       sum(coalesce(sold_quantity, 0))::BIGINT AS units,
       sum(coalesce(gross, 0))::DOUBLE AS gross_revenue,
       sum(coalesce(discount, 0))::DOUBLE AS total_discount,
       sum(coalesce(tax, 0))::DOUBLE AS total_gst,
       sum(coalesce(gross, 0) - coalesce(discount, 0) + coalesce(tax, 0))::DOUBLE AS net_revenue
FROM ({{billed_lines}})
GROUP BY sale_date, medicine_id
