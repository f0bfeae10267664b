WITH leads AS (
    SELECT sale_id, consequent AS medicine_id, max(confidence) AS confidence
    FROM ({{frequent_set_occurrences}})
    JOIN ({{association_rules}}) ON antecedent = array_to_string(ids, ',')
    GROUP BY ALL
)
SELECT sale_id,
       (row_number() OVER (PARTITION BY sale_id ORDER BY confidence DESC, medicine_id))::INTEGER
       AS offer_rank,
       medicine_id,
       confidence
FROM leads
ANTI JOIN pharmacy_sale_item USING (sale_id, medicine_id)
QUALIFY offer_rank <= 3
