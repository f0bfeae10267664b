-- One row for every frequent set and bill that contains it.
WITH RECURSIVE members AS MATERIALIZED ({{basket_members}}),
baskets AS (SELECT count(DISTINCT sale_id) AS total FROM members),
found (ids, sale_id, basket_count) AS (
    SELECT DISTINCT []::BIGINT[], sale_id, 0::BIGINT FROM members
    UNION ALL
    SELECT list_append(ids, medicine_id), sale_id,
           count(*) OVER (PARTITION BY ids, medicine_id) AS n
    FROM found
    JOIN members USING (sale_id)
    WHERE ids = [] OR medicine_id > ids[-1]
    QUALIFY n >= 5 AND 500 * n >= (SELECT total FROM baskets)
)
SELECT *, basket_count / (SELECT total FROM baskets) AS support FROM found WHERE ids <> []
