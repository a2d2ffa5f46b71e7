$catalog(food_masters)
UNION ALL $catalog(food_orders)
UNION ALL $catalog(food_order_items)
UNION ALL $catalog(food_deliveries)
UNION ALL $catalog(hotel_csv_lines)
UNION ALL $catalog(rental_bookings)
UNION ALL $catalog(rental_masters)
UNION ALL $catalog(movie_masters)
UNION ALL $catalog(movie_ratings)
UNION ALL $catalog(movie_tags)
UNION ALL $catalog(movie_genome_scores)
UNION ALL $catalog(daily_sales_changes)
