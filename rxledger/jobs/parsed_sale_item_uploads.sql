WITH fields AS (
    SELECT line_id, [nullif(trim(field, ' '), '') FOR field IN string_split(raw_line, ',')] AS f
    FROM sale_item_upload
    WHERE trim(raw_line, ' ') <> ''
),
judged AS (
    SELECT line_id,
           CASE
               WHEN len(f) <> 7 THEN 'field_count'
               WHEN f[1] IS NULL THEN 'missing_id'
               WHEN NOT (regexp_full_match(f[1], '\d{1,18}')
                         AND regexp_full_match(f[2], '\d{1,18}')
                         AND regexp_full_match(f[3], '\d{1,18}')
                         AND regexp_full_match(f[5], '-?\d{1,9}')
                         AND regexp_full_match(f[6], '-?\d{1,10}(\.\d\d?)?')
                         AND regexp_full_match(f[7], '-?\d{1,10}(\.\d\d?)?')) THEN 'bad_number'
               ELSE 'ok'
           END AS status,
           CASE WHEN status = 'ok' THEN f END AS valid
    FROM fields
    WHERE f[1] IS DISTINCT FROM 'sale_item_id'
)
SELECT line_id,
       status,
       valid[1]::BIGINT AS sale_item_id,
       valid[2]::BIGINT AS sale_id,
       valid[3]::BIGINT AS medicine_id,
       valid[4] AS batch_no,
       valid[5]::INTEGER AS sold_quantity,
       valid[6]::DECIMAL(12, 2) AS selling_price,
       valid[7]::DECIMAL(12, 2) AS discount_amount
FROM judged
