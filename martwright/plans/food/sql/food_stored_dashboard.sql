WITH lines AS (
    SELECT year(order_date)::INT AS year, month(order_date)::INT AS month, order_id, subtotal,
        delivery_status, brand_name AS restaurant_name
    FROM food_fact_incremental AS fact
    JOIN food_dim_restaurant AS outlet
        ON outlet.restaurant_id = fact.restaurant_id AND eff_start_ts = restaurant_since
), by_year AS (
    SELECT year, $kpis(subtotal) FROM lines WHERE delivery_status = 'Delivered' GROUP BY ALL
), chosen AS (
    SELECT * FROM lines WHERE year = (SELECT max(year) FROM by_year)
), brands AS (
    SELECT year, month, restaurant_name, delivery_status, $kpis(subtotal)
    FROM chosen
    WHERE month = (SELECT max(month) FROM chosen)
    GROUP BY ALL
), panels AS (
    SELECT 'lifetime' AS panel, 1 AS place, sum(total_revenue) AS total_revenue,
        coalesce(sum(total_orders), 0)::BIGINT AS total_orders, max(max_order_value) AS max_order_value
    FROM by_year
    UNION ALL BY NAME
    SELECT 'year' AS panel, row_number() OVER (ORDER BY this.year) AS place, this.*,
        this.total_revenue - prior.total_revenue AS revenue_change,
        this.total_orders - prior.total_orders AS total_orders_delta,
        this.avg_revenue_per_order - prior.avg_revenue_per_order AS per_order_change,
        this.avg_revenue_per_item - prior.avg_revenue_per_item AS per_item_change,
        this.max_order_value - prior.max_order_value AS max_change
    FROM by_year AS this LEFT JOIN by_year AS prior ON prior.year = this.year - 1
    UNION ALL BY NAME
    SELECT 'trend' AS panel, row_number() OVER (ORDER BY month) AS place, year, month,
        strftime(make_date(year, month, 1), '%b') AS month_label, sum(subtotal) AS total_revenue
    FROM chosen
    WHERE delivery_status = 'Delivered'
    GROUP BY year, month
    UNION ALL BY NAME
    SELECT 'active_month' AS panel, row_number() OVER (ORDER BY month) AS place, year, month
    FROM chosen
    GROUP BY year, month
    UNION ALL BY NAME
    SELECT 'restaurant' AS panel, *, row_number() OVER (
        ORDER BY total_revenue DESC NULLS FIRST, restaurant_name, delivery_status NULLS LAST
    ) AS place
    FROM brands
    QUALIFY place <= 10
)
SELECT panel, place::INT AS place, year, month, month_label, restaurant_name, delivery_status,
    total_revenue::DECIMAL(34, 2) AS total_revenue, total_orders, avg_revenue_per_order,
    avg_revenue_per_item, max_order_value, revenue_change::DECIMAL(25, 2) AS total_revenue_delta,
    total_orders_delta, per_order_change::DECIMAL(25, 2) AS avg_revenue_per_order_delta,
    per_item_change::DECIMAL(25, 2) AS avg_revenue_per_item_delta,
    max_change::DECIMAL(15, 2) AS max_order_value_delta
FROM panels
