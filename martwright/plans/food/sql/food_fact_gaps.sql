SELECT order_line_id, order_id, reason, subtotal
FROM line_matches
WHERE is_final AND reason IS NOT NULL
