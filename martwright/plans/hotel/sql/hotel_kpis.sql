SELECT avg(total_amount) AS avg_booking_value, sum(num_guests)::BIGINT AS total_guests,
    count(*) AS total_bookings, sum(total_amount) AS total_revenue
FROM hotel_booking_clean
