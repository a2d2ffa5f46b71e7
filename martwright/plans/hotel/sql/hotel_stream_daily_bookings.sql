SELECT * FROM hotel_daily_bookings
