SELECT booking_id, listing_id, host_id, total_amount, service_fee, cleaning_fee, accommodates,
    bedrooms, bathrooms, price_per_night, response_rate
FROM rental_wide
