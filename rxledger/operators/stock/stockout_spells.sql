WITH days_out AS (
    SELECT *, day - (row_number() OVER (PARTITION BY medicine_id ORDER BY day))::INTEGER AS spell
    FROM ({{daily_stock}})
    WHERE stock <= 0
)
SELECT medicine_id,
       min(day) AS first_day,
       max(day) AS last_day,
       count(*)::INTEGER AS days_out,
       min(stock)::BIGINT AS lowest_stock,
       max(day) = DATE '2025-11-30' AS is_open
FROM days_out
GROUP BY medicine_id, spell
