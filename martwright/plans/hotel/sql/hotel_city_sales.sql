SELECT hotel_city, sum(total_amount) AS total_revenue FROM hotel_booking_clean GROUP BY ALL
