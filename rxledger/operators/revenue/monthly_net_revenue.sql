SELECT month_start, sum(coalesce(gross, 0) - coalesce(discount, 0) + coalesce(tax, 0)) AS net
FROM ({{billed_lines}})
WHERE month_start IS NOT NULL
GROUP BY month_start
