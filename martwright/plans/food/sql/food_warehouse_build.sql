WITH feeds AS (
    SELECT name,
        (SELECT count(*) FROM food_records WHERE feed = name) AS landed,
        (SELECT count(*) FROM accepted_keys WHERE feed = name) AS accepted,
        (SELECT count(DISTINCT record_key) FROM accepted_keys WHERE feed = name) AS refined
    FROM unnest(['location', 'restaurant', 'customer', 'customer-address', 'menu', 'delivery-agent',
        'orders', 'order-items', 'delivery']) AS names (name)
)
SELECT 'landing' AS layer, name AS table_name, landed AS row_count FROM feeds
UNION ALL SELECT 'rejected', name, landed - accepted FROM feeds
UNION ALL SELECT 'refined', name, refined FROM feeds
UNION ALL SELECT 'analytics', 'food_dim_location', count(*) FROM food_dim_location
UNION ALL SELECT 'analytics', 'food_dim_restaurant', count(*) FROM food_dim_restaurant
UNION ALL SELECT 'analytics', 'food_dim_customer', count(*) FROM food_dim_customer
UNION ALL SELECT 'analytics', 'food_dim_address', count(*) FROM food_dim_address
UNION ALL SELECT 'analytics', 'food_dim_menu', count(*) FROM food_dim_menu
UNION ALL SELECT 'analytics', 'food_dim_agent', count(*) FROM food_dim_agent
UNION ALL SELECT 'analytics', 'food_dim_date', count(*) FROM calendar_days
UNION ALL SELECT 'analytics', 'food_fact_incremental', count(*) FROM food_fact_incremental
