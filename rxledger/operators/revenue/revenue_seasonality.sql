WITH whole_months AS (
    SELECT *
    FROM ({{monthly_net_revenue}})
    QUALIFY month_start NOT IN (min(month_start) OVER (), max(month_start) OVER ())
)
SELECT month(month_start)::INTEGER AS month_of_year,
       count(*) AS months_observed,
       avg(net)::DOUBLE AS avg_net_revenue,
       avg(net)::DOUBLE / nullif((SELECT avg(net) FROM whole_months), 0) AS seasonal_index,
       (rank() OVER (ORDER BY avg(net) DESC))::INTEGER AS peak_rank
FROM whole_months
GROUP BY month_of_year
