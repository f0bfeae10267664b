WITH bought AS (
    SELECT medicine_id, batch_no,
           lower(regexp_replace(batch_no, '[^A-Za-z0-9]', '', 'g')) AS spelling
    FROM purchase_stock
),
lines AS (
    SELECT *, lower(regexp_replace(batch_no, '[^A-Za-z0-9]', '', 'g')) AS spelling
    FROM pharmacy_sale_item ANTI JOIN purchase_stock USING (medicine_id, batch_no)
),
explained AS (
    SELECT *,
           CASE
               WHEN medicine_id IS NULL THEN 'no_medicine_id'
               WHEN NOT EXISTS (FROM bought WHERE medicine_id = lines.medicine_id)
                   THEN 'never_purchased'
               WHEN coalesce(spelling, '') = '' THEN 'no_batch_no'
               WHEN EXISTS (FROM bought
                            WHERE medicine_id = lines.medicine_id AND spelling = lines.spelling)
                   THEN 'mistyped_batch'
               WHEN EXISTS (FROM bought
                            WHERE medicine_id <> lines.medicine_id AND batch_no = lines.batch_no)
                   THEN 'other_medicine'
               ELSE 'unknown_batch'
           END AS cause
    FROM lines
)
SELECT medicine_id,
       cause,
       count(*) AS line_count,
       coalesce(sum(sold_quantity), 0)::BIGINT AS units,
       coalesce(sum(selling_price::DECIMAL(24, 2) * sold_quantity), 0)::DOUBLE AS gross_value
FROM explained
GROUP BY medicine_id, cause
