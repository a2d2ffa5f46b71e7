SELECT 'total_booking' AS series, date, total_booking::DOUBLE AS value FROM hotel_daily_bookings
UNION ALL
SELECT 'total_revenue', date, total_revenue FROM hotel_daily_bookings
