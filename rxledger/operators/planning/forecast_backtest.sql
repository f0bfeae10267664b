WITH sold AS (
    SELECT medicine_id, date_trunc('week', sale_datetime)::DATE AS monday,
           sum(sold_quantity) AS units
    FROM pharmacy_sale_item
    JOIN pharmacy_sale USING (sale_id)
    SEMI JOIN medicine USING (medicine_id)
    GROUP BY ALL
),
calendar AS (
    SELECT medicine_id, origin, unnest(range(-52, 4))::INTEGER AS week
    FROM unnest(['2025-08-11', '2025-09-08', '2025-10-06', '2025-11-03']::DATE[]) AS days (origin)
    JOIN sold ON origin - monday BETWEEN 1 AND 364
    GROUP BY medicine_id, origin
),
series AS (
    SELECT calendar.*, coalesce(units, 0)::BIGINT AS units
    FROM calendar
    LEFT JOIN sold ON sold.medicine_id = calendar.medicine_id AND monday = origin + 7 * week
),
fits AS (
    SELECT medicine_id, origin, avg(units) AS mean, arg_max(units, week) AS latest,
           regr_intercept(units, week) AS intercept, regr_slope(units, week) AS slope
    FROM series
    WHERE week < 0
    GROUP BY medicine_id, origin
),
forecasts AS (
    SELECT origin, medicine_id, units,
           unnest(['mean', 'last', 'trend']) AS method,
           greatest(unnest([mean, latest, intercept + slope * week]), 0) AS forecast
    FROM series
    JOIN fits USING (medicine_id, origin)
    WHERE week >= 0
)
SELECT origin,
       method,
       count(DISTINCT medicine_id) AS medicine_count,
       sum(units)::BIGINT AS actual_units,
       sum(forecast) AS forecast_units,
       sum(abs(forecast - units)) AS abs_error,
       100 * abs_error / nullif(actual_units, 0) AS error_pct
FROM forecasts
GROUP BY origin, method
