SELECT subject, unique_field, count(*) AS n_records
FROM (
    SELECT 'movie' AS subject, movie_id::TEXT AS unique_field FROM movie_dim_movies
    UNION ALL SELECT 'genome_tag', tag_id::TEXT FROM movie_dim_tags
    UNION ALL SELECT 'rental_booking', booking_id FROM rental_bookings
    UNION ALL SELECT 'hotel_booking', booking_id FROM hotel_bronze_load
)
GROUP BY ALL
HAVING count(unique_field) > 1
