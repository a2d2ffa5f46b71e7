-- The counts that the sketches of orders and customers estimate.
SELECT year(ordered_at)::INT AS year, month(ordered_at)::INT AS month, count(*) AS raw_rows,
    count(DISTINCT order_id) AS orders, count(DISTINCT customer_uid_fk) AS customers
FROM accepted_orders
WHERE ordered_at IS NOT NULL
GROUP BY GROUPING SETS ((year, month), (year))
