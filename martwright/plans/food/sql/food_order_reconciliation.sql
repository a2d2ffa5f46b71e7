WITH orders AS (
    SELECT coalesce(order_id, order_id_fk) AS id, count(order_id) AS headers,
        max(order_total_inr) AS header_total, sum(line_total_inr)::DECIMAL(24, 2) AS lines_total,
        count(order_line_id) AS line_count, count(line_total_inr) AS priced_lines
    FROM food_order_header FULL JOIN food_order_line ON order_id = order_id_fk
    GROUP BY id
)
SELECT id AS order_id,
    CASE
        WHEN headers = 0 THEN 'no_header'
        WHEN line_count = 0 THEN 'no_lines'
        WHEN header_total IS NULL OR priced_lines < line_count THEN 'missing_amount'
        WHEN header_total <> lines_total THEN 'mismatch'
    END AS issue,
    header_total, lines_total, line_count,
    (header_total - lines_total)::DECIMAL(25, 2) AS difference
FROM orders
WHERE issue IS NOT NULL
