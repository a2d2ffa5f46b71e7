SELECT sale_date, sale_amount
FROM (SELECT DISTINCT ON (sale_date) * FROM sales_states ORDER BY loaded_at DESC, row_no DESC)
WHERE is_present
