WITH prices AS (
    SELECT medicine_id,
           supplier_id,
           sum(purchase_quantity)::BIGINT AS units,
           (100 * sum(spend))::HUGEINT / (100 * units) AS avg_price
    FROM ({{valued_purchases}})
    WHERE DATE '2025-12-01' - purchase_date BETWEEN 1 AND 365
      AND medicine_id IS NOT NULL AND supplier_id IS NOT NULL
      AND purchase_price IS NOT NULL AND purchase_quantity > 0
    GROUP BY medicine_id, supplier_id
)
SELECT *,
       first(supplier_id) OVER (PARTITION BY medicine_id ORDER BY avg_price, supplier_id)
       AS best_supplier_id,
       min(avg_price) OVER (PARTITION BY medicine_id) AS best_price,
       (avg_price - best_price) * units AS possible_saving
FROM prices
QUALIFY count(*) OVER (PARTITION BY medicine_id) > 1
