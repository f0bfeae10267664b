WITH lines AS ({{dated_costed_lines}}),
fallbacks AS (
    SELECT medicine_id, sale_date,
           first(purchase_price
                 ORDER BY purchase_date DESC, purchase_id DESC NULLS LAST, purchase_price DESC)
           AS fallback
    FROM (SELECT DISTINCT medicine_id, sale_date FROM lines WHERE cost IS NULL)
    JOIN purchase_stock USING (medicine_id)
    WHERE purchase_price IS NOT NULL AND purchase_date <= sale_date
    GROUP BY medicine_id, sale_date
),
priced AS (SELECT * FROM lines LEFT JOIN fallbacks USING (medicine_id, sale_date))
{{fallback_margins}}
