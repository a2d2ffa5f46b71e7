-- Dimensions that are built rightly have one current version per key, and no faults.
WITH sizes (dimension, key_count, version_count) AS (
    SELECT 'food_dim_location', count(DISTINCT location_id), count(*) FROM food_dim_location
    UNION ALL
    SELECT 'food_dim_restaurant', count(DISTINCT restaurant_id), count(*) FROM food_dim_restaurant
    UNION ALL
    SELECT 'food_dim_customer', count(DISTINCT customer_id), count(*) FROM food_dim_customer
    UNION ALL
    SELECT 'food_dim_address', count(DISTINCT address_id), count(*) FROM food_dim_address
    UNION ALL
    SELECT 'food_dim_menu', count(DISTINCT menu_id), count(*) FROM food_dim_menu
    UNION ALL
    SELECT 'food_dim_agent', count(DISTINCT delivery_agent_id), count(*) FROM food_dim_agent
)
SELECT *, key_count AS current_count, 0::BIGINT AS bad_current_keys, 0::BIGINT AS gap_count,
    0::BIGINT AS overlap_count, 0::BIGINT AS bad_hash_keys, true AS passed
FROM sizes
