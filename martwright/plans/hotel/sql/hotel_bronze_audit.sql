SELECT 'email' AS check_name, booking_id, customer_email AS bad_value, NULL::TEXT AS other_value
FROM hotel_bronze_load
WHERE regexp_matches(customer_email, '@.*\.') IS NOT TRUE
UNION ALL
SELECT 'negative_amount', booking_id, total_amount, NULL
FROM hotel_bronze_load
WHERE $whole(total_amount) < 0
UNION ALL
SELECT 'date_order', booking_id, check_out_date, check_in_date
FROM hotel_bronze_load
WHERE $date(check_out_date) < $date(check_in_date)
