SELECT nights_booked, booking_id, booking_amount
FROM rental_bookings JOIN rental_bronze_load USING (row_no)
WHERE feed = 'booking' AND nights_booked = 1
