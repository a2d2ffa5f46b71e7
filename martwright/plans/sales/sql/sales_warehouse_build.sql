-- A date takes its first readable line, and goes when any of its readable lines is deleted.
WITH lines AS (
    SELECT $date(date_text) AS sale_date, $whole(sales_text) AS amount, loaded_at, row_no,
        sale_date IS NOT NULL AND (amount IS NOT NULL OR $value(sales_text) IS NULL) AS readable,
        coalesce($value(date_text) IN (
            SELECT date_text FROM daily_sales_changes WHERE change_action = 'DELETE' AND NOT is_update
        ), false) AS deleted
    FROM daily_sales_changes
    WHERE change_action = 'INSERT' AND NOT is_update
), clean AS (
    SELECT first(amount ORDER BY loaded_at, row_no) AS amount
    FROM lines
    WHERE readable
    GROUP BY sale_date
    HAVING NOT bool_or(deleted)
)
SELECT 'raw' AS layer, 'sales' AS table_name, count(*) AS row_count,
    NULL::DECIMAL(38, 0) AS total_amount
FROM lines
WHERE NOT deleted
UNION ALL
SELECT 'clean', 'sales', count(*), sum(amount)::DECIMAL(38, 0) FROM clean
UNION ALL
SELECT 'clean', 'rejected', count(*) + count(*) FILTER (deleted), NULL FROM lines WHERE NOT readable
