WITH unmatched (relationship, child_id, from_field) AS (
    SELECT 'line_order', order_line_id, order_id_fk::TEXT
    FROM food_order_line ANTI JOIN food_order_header ON order_id_fk = order_id
    UNION ALL
    SELECT 'line_menu', order_line_id, menu_id_fk::TEXT
    FROM food_order_line ANTI JOIN food_dim_menu ON menu_id_fk = menu_id
    UNION ALL
    SELECT 'order_customer', order_id, customer_uid_fk
    FROM food_order_header ANTI JOIN food_dim_customer ON customer_uid_fk = customer_id
    UNION ALL
    SELECT 'order_restaurant', order_id, restaurant_id_fk::TEXT
    FROM food_order_header ANTI JOIN food_dim_restaurant ON restaurant_id_fk = restaurant_id
    UNION ALL
    SELECT 'delivery_order', delivery_id, order_id_fk::TEXT
    FROM food_delivery_hub ANTI JOIN food_order_header ON order_id_fk = order_id
    UNION ALL
    SELECT 'delivery_agent', delivery_id, rider_id_fk::TEXT
    FROM food_delivery_hub ANTI JOIN food_dim_agent ON rider_id_fk = delivery_agent_id
    UNION ALL
    SELECT 'delivery_address', delivery_id, ship_to_address_id::TEXT
    FROM food_delivery_hub ANTI JOIN food_dim_address ON ship_to_address_id = address_id
    UNION ALL
    SELECT 'restaurant_location', restaurant_id, location_id_fk::TEXT
    FROM food_dim_restaurant ANTI JOIN food_location_hub ON location_id_fk = location_id
    WHERE is_current_row
)
SELECT * FROM unmatched WHERE from_field IS NOT NULL
