WITH checks AS (SELECT DATE '2025-09-01' + unnest(range(123))::INTEGER AS day),
movements AS (
    SELECT medicine_id, sale_datetime::DATE AS moved_on,
           greatest(line.loaded_at, header.loaded_at)::DATE AS loaded_on,
           0 AS purchased, coalesce(sold_quantity, 0) AS sold
    FROM pharmacy_sale_item AS line JOIN pharmacy_sale AS header USING (sale_id)
    UNION ALL
    SELECT medicine_id, purchase_date, loaded_at::DATE, purchase_quantity, NULL FROM purchase_stock
),
seen AS NOT MATERIALIZED (
    FROM checks JOIN movements ON moved_on < day AND loaded_on < day
    WHERE medicine_id IN (SELECT medicine_id FROM medicine)
),
weeks AS (
    SELECT medicine_id, day AS monday, sum(sold) AS units
    FROM seen
    WHERE isodow(day) = 1 AND sold IS NOT NULL AND day - moved_on <= 364
    GROUP BY medicine_id, day, (day - moved_on - 1) // 7
),
points AS (
    SELECT medicine_id, monday,
           ceil(2 * (sum(units) / 52) + 1.65 * sqrt(2)
                * sqrt((52 * sum(units * units) - sum(units) * sum(units)) / (52 * 51)))::BIGINT
           AS reorder_point
    FROM weeks
    GROUP BY ALL
),
stocks AS (
    SELECT medicine_id, day, date_trunc('week', day)::DATE AS monday,
           sum(coalesce(purchased, 0)::BIGINT - coalesce(sold, 0))::BIGINT AS stock
    FROM seen
    GROUP BY ALL
),
low AS (
    SELECT *, day - (row_number() OVER (PARTITION BY medicine_id ORDER BY day))::INTEGER AS run
    FROM stocks JOIN points USING (medicine_id, monday)
    WHERE stock <= reorder_point
)
SELECT medicine_id,
       min(day) AS opened_on,
       arg_min(stock, day) AS stock,
       arg_min(reorder_point, day) AS reorder_point,
       nullif(max(day) + 1, DATE '2026-01-02') AS closed_on
FROM low
GROUP BY medicine_id, run
