WITH RECURSIVE links AS MATERIALIZED (
    SELECT * FROM ({{medicine_partners}}) WHERE similarity >= 0.1
),
reachable (medicine_id, relative_id) AS (
    SELECT medicine_id, medicine_id FROM ({{basket_members}})
    UNION
    SELECT reachable.medicine_id, partner_id
    FROM reachable
    JOIN links ON links.medicine_id = relative_id
)
SELECT medicine_id,
       min(relative_id) AS family_id,
       count(DISTINCT relative_id) AS family_size,
       (SELECT count(*) FROM links WHERE links.medicine_id = reachable.medicine_id) AS link_count
FROM reachable
GROUP BY medicine_id
