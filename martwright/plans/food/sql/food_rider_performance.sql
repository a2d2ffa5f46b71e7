WITH latest AS (
    SELECT DISTINCT ON (order_id_fk) order_id_fk AS order_id, delivered_ts
    FROM food_delivery_hub
    ORDER BY updated_ts DESC NULLS LAST, delivery_id DESC, rider_id_fk DESC
), carried AS (
    SELECT DISTINCT order_id, delivery_agent_id, order_date, delivery_status,
        CASE WHEN delivery_status = 'Delivered' AND delivered_ts >= ordered_at
            THEN (epoch_us(delivered_ts) - epoch_us(ordered_at)) / 6e7
        END AS took,
        CASE WHEN regexp_full_match(estimated_time, '[0-9]{1,4}( min| mins)?')
            THEN split_part(estimated_time, ' ', 1)::INT
        END AS estimate
    FROM food_fact_order_line JOIN food_order_header USING (order_id) JOIN latest USING (order_id)
)
SELECT delivery_agent_id, year(order_date)::INT AS year, month(order_date)::INT AS month, rider_name,
    count(*) AS total_orders, count(*) FILTER (delivery_status = 'Delivered') AS delivered_orders,
    count(took) AS timed_orders, avg(took) AS avg_minutes, count(took + estimate) AS estimated_orders,
    count(*) FILTER (took > estimate) AS late_orders
FROM carried JOIN food_dim_agent USING (delivery_agent_id)
WHERE is_current_row
GROUP BY ALL
