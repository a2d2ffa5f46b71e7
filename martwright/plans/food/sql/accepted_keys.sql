-- The key of every record that a hub accepts.
SELECT 'location' AS feed, loaded_at, location_id::TEXT AS record_key FROM accepted_locations
UNION ALL SELECT 'restaurant', loaded_at, restaurant_id::TEXT FROM accepted_restaurants
UNION ALL SELECT 'customer', loaded_at, customer_uid FROM accepted_customers
UNION ALL SELECT 'customer-address', loaded_at, address_id::TEXT FROM accepted_addresses
UNION ALL SELECT 'menu', loaded_at, menu_id::TEXT FROM accepted_menus
UNION ALL SELECT 'delivery-agent', loaded_at, rider_id::TEXT FROM accepted_agents
UNION ALL SELECT 'orders', loaded_at, order_id::TEXT FROM accepted_orders
UNION ALL SELECT 'order-items', loaded_at, order_line_id::TEXT FROM accepted_lines
UNION ALL
SELECT 'delivery', loaded_at, [delivery_id, order_id_fk, rider_id_fk]::TEXT FROM accepted_deliveries
