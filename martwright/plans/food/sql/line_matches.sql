-- Every line known after each load, with what it finds in the tables as they then stand.
WITH runs AS (
    SELECT loaded_at AS run FROM food_masters UNION SELECT loaded_at FROM food_records
), lines AS (
    SELECT DISTINCT ON (run, order_line_id) *
    FROM runs JOIN line_states ON loaded_at <= run
    ORDER BY loaded_at DESC
), headers AS (
    SELECT DISTINCT ON (run, order_id) *
    FROM runs JOIN order_states ON loaded_at <= run
    ORDER BY loaded_at DESC
), delivery_rows AS (
    SELECT DISTINCT ON (run, delivery_id, order_id_fk, rider_id_fk) *
    FROM runs JOIN accepted_deliveries ON loaded_at <= run
    ORDER BY loaded_at DESC, row_no DESC
), deliveries AS (
    SELECT DISTINCT ON (run, order_id_fk) *,
        max(loaded_at) OVER (PARTITION BY run, order_id_fk) AS last_report
    FROM delivery_rows
    ORDER BY updated_ts DESC NULLS LAST, delivery_id DESC, rider_id_fk DESC
), addresses AS (
    SELECT DISTINCT ON (run, customer_uid_fk) *
    FROM runs JOIN food_dim_address ON eff_start_ts <= run AND (eff_end_ts > run) IS NOT FALSE
    WHERE upper(trim(is_primary, ' ')) IN ('Y', 'YES', '1', 'TRUE')
    ORDER BY address_id
)
SELECT lines.order_line_id, lines.order_id_fk AS order_id, customer.customer_id,
    addresses.address_id, restaurant.restaurant_id, place.location_id, dish.menu_id,
    rider.delivery_agent_id, headers.ordered_at::DATE AS order_date,
    customer.eff_start_ts AS customer_since, addresses.eff_start_ts AS address_since,
    restaurant.eff_start_ts AS restaurant_since, place.eff_start_ts AS location_since,
    dish.eff_start_ts AS menu_since, rider.eff_start_ts AS agent_since,
    lines.qty AS quantity, lines.unit_price_inr AS price, lines.line_total_inr AS subtotal,
    deliveries.ship_status AS delivery_status, deliveries.eta_text AS estimated_time,
    lines.run AS merged_at,
    lines.run = greatest(lines.loaded_at, headers.loaded_at, deliveries.last_report) AS came_again,
    lines.run = (SELECT max(run) FROM runs) AS is_final,
    CASE
        WHEN headers.order_id IS NULL THEN 'order'
        WHEN deliveries.delivery_id IS NULL THEN 'delivery'
        WHEN customer.customer_id IS NULL THEN 'customer'
        WHEN addresses.address_id IS NULL THEN 'primary_address'
        WHEN restaurant.restaurant_id IS NULL THEN 'restaurant'
        WHEN place.location_id IS NULL THEN 'location'
        WHEN dish.menu_id IS NULL THEN 'menu'
        WHEN rider.delivery_agent_id IS NULL THEN 'agent'
        WHEN (order_date <= DATE '2025-10-01') IS NOT TRUE THEN 'date'
    END AS reason
FROM lines
LEFT JOIN headers ON headers.run = lines.run AND headers.order_id = lines.order_id_fk
LEFT JOIN deliveries ON deliveries.run = lines.run AND deliveries.order_id_fk = lines.order_id_fk
LEFT JOIN addresses
    ON addresses.run = lines.run AND addresses.customer_uid_fk = headers.customer_uid_fk
ASOF LEFT JOIN food_dim_customer AS customer
    ON customer.customer_id = headers.customer_uid_fk AND lines.run >= customer.eff_start_ts
ASOF LEFT JOIN food_dim_restaurant AS restaurant
    ON restaurant.restaurant_id = headers.restaurant_id_fk AND lines.run >= restaurant.eff_start_ts
ASOF LEFT JOIN food_dim_location AS place
    ON place.location_id = restaurant.location_id_fk AND lines.run >= place.eff_start_ts
ASOF LEFT JOIN food_dim_menu AS dish
    ON dish.menu_id = lines.menu_id_fk AND lines.run >= dish.eff_start_ts
ASOF LEFT JOIN food_dim_agent AS rider
    ON rider.delivery_agent_id = deliveries.rider_id_fk AND lines.run >= rider.eff_start_ts
