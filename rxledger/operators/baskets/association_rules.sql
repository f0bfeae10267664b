WITH sets AS MATERIALIZED (SELECT DISTINCT * EXCLUDE (sale_id) FROM ({{frequent_set_occurrences}})),
splits AS (SELECT *, unnest(ids) AS consequent FROM sets)
SELECT array_to_string(given.ids, ',') AS antecedent,
       consequent,
       splits.basket_count,
       splits.support,
       splits.basket_count / given.basket_count AS confidence,
       confidence / alone.support AS lift
FROM splits
JOIN sets AS given ON given.ids = [id FOR id IN splits.ids IF id <> consequent]
JOIN sets AS alone ON alone.ids = [consequent]
WHERE 100 * splits.basket_count >= 15 * given.basket_count
