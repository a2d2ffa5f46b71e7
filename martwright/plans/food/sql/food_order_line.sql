SELECT DISTINCT ON (order_line_id) * EXCLUDE (loaded_at, row_no)
FROM line_states
ORDER BY loaded_at DESC
