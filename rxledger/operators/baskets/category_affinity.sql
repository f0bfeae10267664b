WITH members AS MATERIALIZED (
    SELECT sale_id, kind, count(*) OVER (PARTITION BY kind) AS baskets
    FROM (SELECT DISTINCT sale_id, lower(trim(category, ' ')) AS kind
          FROM pharmacy_sale_item JOIN medicine USING (medicine_id)
          WHERE sale_id IS NOT NULL AND kind <> '')
)
SELECT this.kind AS category,
       that.kind AS other_category,
       count(*) AS basket_count,
       count(*) / (SELECT count(DISTINCT sale_id) FROM members) AS support,
       count(*) / this.baskets AS confidence,
       confidence * (SELECT count(DISTINCT sale_id) FROM members) / that.baskets AS lift
FROM members AS this
JOIN members AS that ON this.sale_id = that.sale_id AND this.kind <> that.kind
GROUP BY this.kind, that.kind, this.baskets, that.baskets
