WITH RECURSIVE sold AS MATERIALIZED (
    SELECT medicine_id, sale_datetime::DATE AS day, sum(sold_quantity) AS units
    FROM pharmacy_sale_item JOIN pharmacy_sale USING (sale_id)
    WHERE DATE '2025-12-01' - sale_datetime::DATE BETWEEN 1 AND 364
    GROUP BY ALL
),
pace AS (SELECT medicine_id, greatest(sum(units), 0)::BIGINT AS yearly FROM sold GROUP BY ALL),
offers AS (
    SELECT discount_pct,
           yearly * (end_date - start_date + 1) AS usual_parts,
           364 * (SELECT coalesce(sum(units), 0) FROM sold
                  WHERE medicine_id = offer.medicine_id AND day BETWEEN start_date AND end_date)
           AS sold_parts
    FROM medicine_offer AS offer JOIN pace USING (medicine_id)
    WHERE discount_pct > 0 AND start_date <= end_date
      AND start_date >= DATE '2025-12-01' - 364 AND end_date < DATE '2025-12-01'
),
queue AS MATERIALIZED (
    SELECT medicine_id, batch_no, expiry_date, remaining_qty,
           coalesce(yearly, 0) * (expiry_date - DATE '2025-11-30') AS demand_parts,
           row_number() OVER (PARTITION BY medicine_id ORDER BY expiry_date, batch_no) AS place
    FROM ({{batch_balances}})
    LEFT JOIN pace USING (medicine_id)
    WHERE remaining_qty > 0 AND expiry_date BETWEEN DATE '2025-12-01' AND DATE '2026-01-30'
),
walk (medicine_id, place, parts, parts_before) AS (
    SELECT DISTINCT medicine_id, 0::BIGINT, 0::BIGINT, 0::BIGINT FROM queue
    UNION ALL
    SELECT queue.medicine_id, queue.place,
           least(364 * remaining_qty, demand_parts - parts_before - parts), parts_before + parts
    FROM walk
    JOIN queue ON queue.medicine_id = walk.medicine_id AND queue.place = walk.place + 1
),
tried AS (
    SELECT medicine_id, batch_no, expiry_date, remaining_qty,
           parts / 364 AS base_sold,
           (SELECT greatest(sum(sold_parts - usual_parts)
                            / nullif(sum(usual_parts * discount_pct), 0), 0) FROM offers) AS response,
           unnest(range(51))::INTEGER AS markdown_pct,
           (SELECT coalesce(max(selling_price) FILTER (batch_no = queue.batch_no),
                            max(selling_price))
            FROM pharmacy_sale_item WHERE medicine_id = queue.medicine_id AND selling_price > 0)
           AS list_price
    FROM queue JOIN walk USING (medicine_id, place)
)
SELECT DISTINCT ON (medicine_id, batch_no) *,
       list_price::DOUBLE * (1 - markdown_pct / 100) AS markdown_price,
       remaining_qty - least(base_sold * (1 + response * markdown_pct), remaining_qty) AS units_left
FROM tried
ORDER BY units_left, markdown_pct
