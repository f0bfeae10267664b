WITH lines AS ({{dated_costed_lines}}),
fallbacks AS (
    SELECT medicine_id, sale_date, median(purchase_price::DOUBLE)::DECIMAL(13, 3) AS fallback
    FROM (SELECT DISTINCT medicine_id, sale_date FROM lines WHERE cost IS NULL)
    JOIN purchase_stock USING (medicine_id)
    WHERE sale_date - purchase_date BETWEEN 0 AND 365
    GROUP BY medicine_id, sale_date
),
priced AS (SELECT * FROM lines LEFT JOIN fallbacks USING (medicine_id, sale_date))
{{fallback_margins}}
