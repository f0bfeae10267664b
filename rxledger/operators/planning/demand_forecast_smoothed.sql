WITH RECURSIVE series AS MATERIALIZED ({{weekly_series}}),
smoothing (medicine_id, alpha, week, level, squared_error) AS (
    SELECT medicine_id, unnest(range(1, 10)) / 10, 0, avg(units), 0::DOUBLE
    FROM series
    GROUP BY medicine_id
    UNION ALL
    SELECT medicine_id, alpha, week + 1, level + alpha * (units - level),
           squared_error + (units - level) ** 2
    FROM smoothing
    JOIN series USING (medicine_id, week)
),
best AS (
    SELECT *
    FROM smoothing
    WHERE week = 52
    QUALIFY squared_error <= (1 + 1e-9) * min(squared_error) OVER (PARTITION BY medicine_id)
)
SELECT DISTINCT ON (medicine_id)
       medicine_id, alpha, greatest(level, 0) AS forecast_qty, sqrt(squared_error / 52) AS rmse
FROM best
ORDER BY alpha
