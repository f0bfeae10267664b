WITH weeks AS (
    SELECT medicine_id,
           sum(sold_quantity) AS units,
           sum(CAST(selling_price AS DECIMAL(24, 2)) * sold_quantity) AS gross,
           sum(coalesce(discount_amount, 0)) AS discount,
           (gross - discount)::DOUBLE - sum(coalesce(unit_cost, 0) * sold_quantity) AS profit,
           discount >= 0.05 * gross AS is_offer
    FROM pharmacy_sale_item
    JOIN pharmacy_sale USING (sale_id)
    LEFT JOIN ({{batch_balances}}) USING (medicine_id, batch_no)
    WHERE medicine_id IS NOT NULL AND selling_price > 0 AND sold_quantity > 0
      AND sale_datetime IS NOT NULL
    GROUP BY medicine_id, date_trunc('week', sale_datetime)
)
SELECT medicine_id,
       count(*) FILTER (is_offer) AS offer_weeks,
       count(*) FILTER (NOT is_offer) AS plain_weeks,
       avg(units) FILTER (is_offer) AS offer_units,
       avg(units) FILTER (NOT is_offer) AS plain_units,
       avg(profit) FILTER (is_offer) AS offer_profit,
       avg(profit) FILTER (NOT is_offer) AS plain_profit
FROM weeks
GROUP BY medicine_id
HAVING offer_weeks > 0 AND plain_weeks > 0
