SELECT DISTINCT ON (order_id) * EXCLUDE (loaded_at, row_no)
FROM order_states
ORDER BY loaded_at DESC
