WITH purchases AS (
    SELECT *, sum(purchase_quantity) OVER (PARTITION BY supplier_id, medicine_id) AS medicine_units
    FROM ({{valued_purchases}})
),
totals AS (
    SELECT supplier_id,
           sum(purchase_quantity) AS units,
           sum(spend) AS spend,
           count(DISTINCT medicine_id) AS medicines,
           avg(purchase_price) AS mean_price,
           first({'id': medicine_id, 'units': medicine_units}
                 ORDER BY medicine_units DESC NULLS FIRST, medicine_id NULLS LAST)
           FILTER (supplier_id IS NOT NULL) AS leader
    FROM purchases
    GROUP BY supplier_id
)
SELECT supplier_id,
       coalesce(supplier_name, 'UNKNOWN') AS supplier_name,
       units::BIGINT AS total_qty_supplied,
       spend::DOUBLE AS total_purchase_value,
       medicines AS distinct_medicines_supplied,
       mean_price::DOUBLE AS avg_purchase_price,
       leader.id AS top_medicine_id,
       coalesce(name, 'UNKNOWN') AS top_medicine_name,
       leader.units::BIGINT AS top_medicine_qty
FROM totals
LEFT JOIN drug_supplier USING (supplier_id)
LEFT JOIN medicine ON medicine_id = leader.id
ORDER BY spend DESC NULLS FIRST
