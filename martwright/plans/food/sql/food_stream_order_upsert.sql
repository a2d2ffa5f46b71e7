SELECT * EXCLUDE (src_file)
FROM food_order_header
JOIN (
    SELECT order_id, min(loaded_at) AS inserted_at, max(loaded_at) AS refined_at,
        count(*) AS loads_seen
    FROM order_states
    GROUP BY order_id
) USING (order_id)
