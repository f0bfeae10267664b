-- Each medicine's day-end stock on every day from its first movement through 2025-11-30.
WITH changes AS (
    SELECT medicine_id, moved_at::DATE AS day, sum(purchased - sold) AS change
    FROM ({{movements}})
    GROUP BY ALL
),
calendar AS (
    SELECT medicine_id,
           unnest(generate_series(min(day), DATE '2025-11-30', INTERVAL 1 DAY))::DATE AS day
    FROM changes
    GROUP BY medicine_id
)
SELECT medicine_id, day, sum(change) OVER (PARTITION BY medicine_id ORDER BY day) AS stock
FROM calendar
LEFT JOIN changes USING (medicine_id, day)
