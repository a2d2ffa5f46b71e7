WITH lines AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM food_fact_order_line
    WHERE delivery_status = 'Delivered'
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, count(DISTINCT order_id) AS total_orders,
    sum(subtotal)::DECIMAL(24, 2) AS total_revenue, active_customers / cohort_size AS retention
FROM lines JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
