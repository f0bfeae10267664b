WITH cohorts AS (
    SELECT customer_id,
           date_trunc('month', min(sale_datetime))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM pharmacy_sale
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT cohort_month,
       date_diff('month', cohort_month, sale_datetime)::INTEGER AS months_since,
       cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS repeat_rate
FROM cohorts
JOIN pharmacy_sale USING (customer_id)
WHERE sale_datetime IS NOT NULL
GROUP BY cohort_month, months_since, cohort_size
