WITH shares AS (
    SELECT medicine_id,
           supplier_id,
           sum(spend) AS paid,
           paid::DOUBLE / sum(paid) OVER (PARTITION BY medicine_id) AS share
    FROM ({{valued_purchases}})
    WHERE medicine_id IS NOT NULL AND supplier_id IS NOT NULL
      AND purchase_quantity > 0 AND purchase_price > 0
    GROUP BY medicine_id, supplier_id
)
SELECT medicine_id,
       sum(paid)::DOUBLE AS purchase_value,
       count(*) AS supplier_count,
       first(supplier_id ORDER BY paid DESC, supplier_id) AS top_supplier_id,
       max(share) AS top_share,
       sum(share * share) AS concentration
FROM shares
GROUP BY medicine_id
