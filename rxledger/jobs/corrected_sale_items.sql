WITH winners AS (
    SELECT * EXCLUDE (line_id, status)
    FROM ({{parsed_sale_item_uploads}})
    WHERE status = 'ok'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY sale_item_id)
)
SELECT *, 'updated' AS origin FROM winners SEMI JOIN pharmacy_sale_item USING (sale_item_id)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN pharmacy_sale_item USING (sale_item_id)
UNION ALL
SELECT * EXCLUDE (is_returned, loaded_at), 'kept'
FROM pharmacy_sale_item ANTI JOIN winners USING (sale_item_id)
