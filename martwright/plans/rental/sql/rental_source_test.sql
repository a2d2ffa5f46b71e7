SELECT row_no, booking_id, booking_amount, 'warn' AS severity
FROM rental_bookings
WHERE booking_amount < 200
