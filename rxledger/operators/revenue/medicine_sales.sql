SELECT medicine_id,
       name,
       sum(sold_quantity)::BIGINT AS units,
       sum(CAST(selling_price AS DECIMAL(24, 2)) * sold_quantity
           * (1 + coalesce(gst_percentage, 0) * 0.01) - coalesce(discount_amount, 0)) AS net
FROM pharmacy_sale_item
JOIN medicine USING (medicine_id)
GROUP BY medicine_id, name
