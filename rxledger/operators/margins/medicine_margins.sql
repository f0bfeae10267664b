SELECT medicine_id,
       name,
       sum(profit)::DOUBLE AS total_gross_profit,
       sum(units)::BIGINT AS total_units_sold,
       100 * total_gross_profit / nullif(sum(gross), 0) AS avg_margin_pct
FROM ({{costed_lines}})
JOIN medicine USING (medicine_id)
GROUP BY medicine_id, name
ORDER BY avg_margin_pct DESC NULLS LAST
