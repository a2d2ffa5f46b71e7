SELECT 'bronze' AS layer, 'raw_bookings' AS table_name, count(*) AS row_count FROM hotel_bronze_load
UNION ALL SELECT 'bronze', 'malformed_lines', count(*) FROM hotel_lines WHERE f IS NULL
UNION ALL SELECT 'bronze', 'audit_findings', count(*) FROM hotel_bronze_audit
UNION ALL SELECT 'silver', 'bookings', count(*) FROM hotel_booking_clean
UNION ALL
SELECT 'silver', 'rejected_bookings', count(*)
FROM hotel_bronze_load
WHERE $date(check_in_date) IS NULL OR $date(check_out_date) IS NULL
    OR (num_guests IS NOT NULL AND $whole(num_guests) IS NULL)
UNION ALL SELECT 'gold', 'booking_clean', count(*) FROM hotel_booking_clean
UNION ALL SELECT 'gold', 'daily_bookings', count(*) FROM hotel_daily_bookings
UNION ALL SELECT 'gold', 'city_sales', count(*) FROM hotel_city_sales
