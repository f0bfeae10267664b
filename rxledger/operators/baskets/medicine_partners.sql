WITH members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY medicine_id) AS baskets FROM ({{basket_members}})
)
SELECT this.medicine_id,
       that.medicine_id AS partner_id,
       count(*) AS shared_baskets,
       count(*) / (this.baskets + that.baskets - count(*)) AS similarity
FROM members AS this
JOIN members AS that ON this.sale_id = that.sale_id AND this.medicine_id <> that.medicine_id
GROUP BY this.medicine_id, that.medicine_id, this.baskets, that.baskets
HAVING count(*) >= 3
