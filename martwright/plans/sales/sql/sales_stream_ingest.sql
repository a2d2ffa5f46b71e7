SELECT $value(date_text) AS date_text, $value(sales_text) AS sales_text
FROM daily_sales_changes
WHERE change_action = 'INSERT' AND NOT is_update
