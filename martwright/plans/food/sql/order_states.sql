-- Each order's hub row after each load that has the order.
SELECT DISTINCT ON (order_id, loaded_at) * REPLACE (
    first(customer_uid_fk) OVER from_insert AS customer_uid_fk,
    first(restaurant_id_fk) OVER from_insert AS restaurant_id_fk,
    first(ordered_at) OVER from_insert AS ordered_at,
    first(created_ts) OVER from_insert AS created_ts
)
FROM accepted_orders
WINDOW from_insert AS (PARTITION BY order_id ORDER BY loaded_at, row_no DESC)
ORDER BY row_no DESC
