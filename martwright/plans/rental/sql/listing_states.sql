SELECT run, is_final, listing_id, host_id, property_type, room_type, city, country, accommodates,
    bedrooms, bathrooms, price_per_night,
    if(price_per_night < 99.5, 'low', if(price_per_night < 199.5, 'medium', 'high'))
        AS price_per_night_tag,
    created_at
FROM rental_winners JOIN rental_masters USING (feed, row_no)
WHERE feed = 'listing'
