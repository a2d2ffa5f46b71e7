-- Each readable change, with the state of its date just after it.
WITH readable AS (
    SELECT $date(date_text) AS sale_date, $whole(sales_text) AS amount, loaded_at, row_no,
        if(NOT is_update AND change_action IN ('INSERT', 'DELETE'), change_action, NULL) AS plain,
        change_action = 'UPDATE' OR (change_action = 'INSERT' AND is_update) AS updates
    FROM daily_sales_changes
    WHERE sale_date IS NOT NULL AND (amount IS NOT NULL OR $value(sales_text) IS NULL)
), presence AS (
    SELECT *, coalesce(last(plain IGNORE NULLS) OVER so_far = 'INSERT', false) AS is_present
    FROM readable
    WINDOW so_far AS (PARTITION BY sale_date ORDER BY loaded_at, row_no)
), effects AS (
    SELECT *, is_present AND (updates OR NOT lag(is_present, 1, false) OVER so_far) AS sets_amount
    FROM presence
    WINDOW so_far AS (PARTITION BY sale_date ORDER BY loaded_at, row_no)
)
SELECT sale_date, loaded_at, row_no, is_present,
    (last(if(sets_amount, [amount], NULL) IGNORE NULLS) OVER so_far)[1] AS sale_amount
FROM effects
WINDOW so_far AS (PARTITION BY sale_date ORDER BY loaded_at, row_no)
