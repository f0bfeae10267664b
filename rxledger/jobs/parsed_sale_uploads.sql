WITH fields AS (
    SELECT line_id, [nullif(trim(field, ' '), '') FOR field IN string_split(raw_line, ',')] AS f
    FROM sale_upload
    WHERE trim(raw_line, ' ') <> ''
),
timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(f[2], '(19|20)\d\d-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}'
                                             || '(Z|[+-]\d\d:[0-5]\d)?')
                THEN try_strptime(f[2][:19], '%Y-%m-%d %H:%M:%S')
           END AS clock_time,
           CASE f[2][20]
               WHEN '' THEN 330
               WHEN 'Z' THEN 0
               ELSE TRY_CAST(f[2][20:22] AS INTEGER) * 60
                    + TRY_CAST(f[2][20] || f[2][24:25] AS INTEGER)
           END AS offset_minutes,
           CASE
               WHEN len(f) <> 4 THEN 'field_count'
               WHEN regexp_full_match(f[1], '\d{1,18}') IS NOT TRUE THEN 'bad_id'
               WHEN clock_time IS NULL OR abs(offset_minutes) > 18 * 60 THEN 'bad_time'
               ELSE 'ok'
           END AS status
    FROM fields
    WHERE f[1] IS DISTINCT FROM 'sale_id'
)
SELECT line_id,
       status,
       (CASE status WHEN 'ok' THEN f[1] END)::BIGINT AS sale_id,
       CASE status WHEN 'ok' THEN clock_time + to_minutes(330 - offset_minutes) END
       AS sale_datetime,
       CASE status WHEN 'ok' THEN f[3] END AS customer_type,
       CASE status WHEN 'ok' THEN f[4] END AS payment_mode
FROM timed
