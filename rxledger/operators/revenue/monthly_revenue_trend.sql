WITH selling AS ({{monthly_net_revenue}}),
calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
           AS month_start
    FROM selling
),
months AS (
    SELECT month_start, coalesce(net, 0) AS net FROM calendar LEFT JOIN selling USING (month_start)
)
SELECT this.month_start,
       this.net::DOUBLE AS net_revenue,
       100 * (this.net - month_ago.net)::DOUBLE / nullif(abs(month_ago.net), 0) AS month_change_pct,
       100 * (this.net - year_ago.net)::DOUBLE / nullif(abs(year_ago.net), 0) AS year_change_pct,
       (SELECT CASE WHEN count(*) = 12 THEN sum(net)::DOUBLE END
        FROM months
        WHERE month_start BETWEEN this.month_start - INTERVAL 11 MONTH AND this.month_start)
       AS trailing_year_revenue
FROM months AS this
LEFT JOIN months AS month_ago ON month_ago.month_start = this.month_start - INTERVAL 1 MONTH
LEFT JOIN months AS year_ago ON year_ago.month_start = this.month_start - INTERVAL 12 MONTH
