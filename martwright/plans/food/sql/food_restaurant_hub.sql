SELECT DISTINCT ON (restaurant_id) * EXCLUDE (loaded_at, row_no)
FROM accepted_restaurants
ORDER BY loaded_at DESC, row_no DESC
