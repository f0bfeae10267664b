WITH found AS MATERIALIZED ({{frequent_set_occurrences}}),
sets AS (SELECT DISTINCT ids FROM found),
bundles AS (
    SELECT ids
    FROM sets
    WHERE len(ids) > 1
      AND NOT EXISTS (FROM sets AS larger
                      WHERE len(larger.ids) > len(sets.ids) AND list_has_all(larger.ids, sets.ids))
)
SELECT array_to_string(ids, ',') AS items,
       len(ids)::INTEGER AS item_count,
       basket_count,
       coalesce(sum(selling_price::DECIMAL(24, 2) * sold_quantity), 0)::DOUBLE AS gross_value,
       coalesce(sum(discount_amount), 0)::DOUBLE AS total_discount
FROM bundles
JOIN found USING (ids)
JOIN pharmacy_sale_item USING (sale_id)
WHERE list_contains(ids, medicine_id)
GROUP BY ids, basket_count
