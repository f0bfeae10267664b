-- All 52 weeks before 2025-12-01, numbered from 0, of every catalogued medicine that sold in them.
WITH sold AS (
    SELECT medicine_id,
           (sale_datetime::DATE - DATE '2024-12-02') // 7 AS week,
           sum(sold_quantity) AS units
    FROM pharmacy_sale_item
    JOIN pharmacy_sale USING (sale_id)
    SEMI JOIN medicine USING (medicine_id)
    WHERE sale_datetime >= DATE '2024-12-02' AND sale_datetime < DATE '2025-12-01'
    GROUP BY ALL
),
calendar AS (SELECT medicine_id, unnest(range(52)) AS week FROM sold GROUP BY medicine_id)
SELECT medicine_id, week, coalesce(units, 0)::BIGINT AS units
FROM calendar
LEFT JOIN sold USING (medicine_id, week)
