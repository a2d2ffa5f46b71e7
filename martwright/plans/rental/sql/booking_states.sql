SELECT run, is_final, booking_id, listing_id, booking_date,
    (nights_booked * booking_amount::DECIMAL(23, 2))::DECIMAL(23, 2) AS total_amount,
    service_fee, cleaning_fee, booking_status, created_at
FROM rental_winners JOIN rental_bookings USING (row_no)
WHERE feed = 'booking'
