-- Totals the relation `priced`: dated, costed lines with a `fallback` price.
SELECT medicine_id,
       name,
       coalesce(sum((price - coalesce(cost, fallback, 0)) * units), 0)::DOUBLE
       AS total_gross_profit,
       coalesce(sum(units), 0)::BIGINT AS total_units_sold,
       100 * total_gross_profit / nullif(sum(gross), 0) AS avg_margin_pct,
       coalesce(sum(units) FILTER (cost IS NULL AND fallback IS NOT NULL), 0)::BIGINT
       AS fallback_units,
       coalesce(sum(units) FILTER (cost IS NULL AND fallback IS NULL), 0)::BIGINT AS uncosted_units
FROM priced
GROUP BY medicine_id, name
