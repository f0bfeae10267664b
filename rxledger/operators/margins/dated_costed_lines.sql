-- Costed lines of catalogued medicines, with the day of their earliest header.
SELECT line.*, name, sale_date
FROM ({{costed_lines}}) AS line
JOIN medicine USING (medicine_id)
LEFT JOIN ({{sale_dates}}) USING (sale_id)
