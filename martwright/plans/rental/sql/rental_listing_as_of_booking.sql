SELECT booking_id, booking.listing_id, created_at, valid_from, price_per_night_tag AS tag_then,
    (SELECT arg_max(price_per_night_tag, valid_from) FROM rental_dim_listings
        WHERE listing_id = booking.listing_id) AS tag_now
FROM rental_silver_bookings AS booking
LEFT JOIN rental_dim_listings AS version
    ON version.listing_id = booking.listing_id
    AND valid_from <= created_at AND created_at < valid_to
