-- Each line's hub row after each load that has the line.
SELECT DISTINCT ON (order_line_id, loaded_at) * REPLACE (
    first(order_id_fk) OVER from_insert AS order_id_fk,
    first(menu_id_fk) OVER from_insert AS menu_id_fk
)
FROM accepted_lines
WINDOW from_insert AS (PARTITION BY order_line_id ORDER BY loaded_at, row_no DESC)
ORDER BY row_no DESC
