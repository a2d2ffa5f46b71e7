SELECT 'bronze' AS layer, name AS table_name, count(feed) AS row_count
FROM unnest(['booking', 'listing', 'host']) AS names (name)
LEFT JOIN rental_bronze_load ON feed = name
GROUP BY name
UNION ALL SELECT 'silver', 'rental_silver_bookings', count(*) FROM rental_silver_bookings
UNION ALL SELECT 'silver', 'rental_silver_listings', count(*) FROM rental_silver_listings
UNION ALL SELECT 'silver', 'rental_silver_hosts', count(*) FROM rental_silver_hosts
UNION ALL SELECT 'gold', 'rental_wide', count(*) FROM rental_wide
UNION ALL SELECT 'gold', 'rental_dim_bookings', count(*) FROM rental_dim_bookings
UNION ALL SELECT 'gold', 'rental_dim_hosts', count(*) FROM rental_dim_hosts
UNION ALL SELECT 'gold', 'rental_dim_listings', count(*) FROM rental_dim_listings
UNION ALL SELECT 'gold', 'rental_fact', count(*) FROM rental_fact
