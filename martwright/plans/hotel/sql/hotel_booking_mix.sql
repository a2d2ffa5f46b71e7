SELECT if(grouping(room_type) = 1, 'booking_status', 'room_type') AS breakdown,
    coalesce(booking_status, room_type) AS category, count(*) AS total_bookings
FROM hotel_booking_clean
GROUP BY GROUPING SETS (booking_status, room_type)
