WITH history AS (SELECT * FROM pharmacy_sale WHERE sale_datetime < DATE '2025-07-01'),
lines AS (
    SELECT customer_id, is_returned,
           nullif(count(medicine_id) OVER (PARTITION BY medicine_id), 0) AS popularity
    FROM history
    JOIN pharmacy_sale_item USING (sale_id)
),
habits AS (
    SELECT customer_id,
           avg(coalesce(is_returned, false)::INTEGER) AS return_rate,
           avg(popularity) / (SELECT max(popularity) FROM lines) AS popularity_index
    FROM lines
    GROUP BY customer_id
),
visits AS (
    SELECT customer_id,
           count(DISTINCT sale_id) AS sale_count,
           (DATE '2025-07-01' - max(sale_datetime)::DATE)::INTEGER AS recency_days,
           sale_count / (1 + recency_days) AS engagement_score
    FROM history
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
       EXISTS (FROM pharmacy_sale
               WHERE customer_id = visits.customer_id
                 AND sale_datetime::DATE - DATE '2025-07-01' BETWEEN 0 AND 179) AS buys_again
FROM visits
LEFT JOIN habits USING (customer_id)
