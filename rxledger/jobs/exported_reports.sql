WITH saved (report, row_count, header, last_column_total) AS (
    SELECT 'monthly_revenue', count(*),
           'month_start,gross_revenue,total_discount,total_gst,net_revenue', sum(net_revenue)
    FROM ({{monthly_revenue}})
    UNION ALL
    SELECT 'top_medicines_by_quantity', count(*), 'medicine_id,name,total_qty_sold',
           sum(total_qty_sold)
    FROM ({{top_medicines_by_quantity}})
    UNION ALL
    SELECT 'top_medicines_by_revenue', count(*), 'medicine_id,name,total_net_revenue',
           sum(total_net_revenue)
    FROM ({{top_medicines_by_revenue}})
    UNION ALL
    SELECT 'near_expiry_batches', count(*),
           'batch_no,medicine_id,medicine_name,expiry_date,purchased_qty,sold_qty,remaining_qty',
           sum(remaining_qty)
    FROM ({{near_expiry_batches}})
    UNION ALL
    SELECT 'supplier_performance', count(*),
           'supplier_id,supplier_name,total_qty_supplied,total_purchase_value,'
           || 'distinct_medicines_supplied,avg_purchase_price,top_medicine_id,top_medicine_name,'
           || 'top_medicine_qty',
           sum(top_medicine_qty)
    FROM ({{supplier_performance}})
    UNION ALL
    SELECT 'medicine_margins', count(*),
           'medicine_id,name,total_gross_profit,total_units_sold,avg_margin_pct',
           sum(avg_margin_pct)
    FROM ({{medicine_margins}})
    UNION ALL
    SELECT 'revenue_by_customer_payment', count(*),
           'customer_type,payment_mode,gross_revenue,total_discount,total_gst,net_revenue',
           sum(net_revenue)
    FROM ({{revenue_by_customer_payment}})
    UNION ALL
    SELECT 'stock_movement', count(*),
           'medicine_id,name,opening_stock,purchases_during_period,sales_during_period,'
           || 'closing_stock',
           sum(closing_stock)
    FROM ({{stock_movement}})
    UNION ALL
    SELECT 'high_discount_impact', count(*),
           'medicine_id,name,gross_sales_value,total_discount,avg_discount_pct,total_qty_sold,'
           || 'total_profit,margin_pct',
           sum(margin_pct)
    FROM ({{high_discount_impact}})
    UNION ALL
    SELECT 'unmatched_sale_items', count(*),
           'sale_item_id,sale_id,medicine_id,batch_no,sold_quantity,selling_price',
           sum(selling_price)
    FROM ({{unmatched_sale_items}})
)
SELECT * REPLACE (coalesce(last_column_total, 0)::DOUBLE AS last_column_total) FROM saved
