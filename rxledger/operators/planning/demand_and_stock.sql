WITH books AS (
    SELECT medicine_id, sum(purchased - sold) AS balance
    FROM ({{movements}})
    WHERE moved_at < DATE '2025-12-01'
    GROUP BY medicine_id
)
SELECT medicine_id,
       avg(units) AS mean,
       stddev_samp(units) AS sd,
       regr_intercept(units, week) AS intercept,
       regr_slope(units, week) AS slope,
       1.65 * sqrt(2) * sd AS safety_stock,
       ceil(2 * mean + safety_stock)::BIGINT AS reorder_point,
       any_value(balance)::BIGINT AS stock
FROM ({{weekly_series}})
JOIN books USING (medicine_id)
GROUP BY medicine_id
