SELECT check_in_date AS date, count(*) AS total_booking, sum(total_amount) AS total_revenue
FROM hotel_booking_clean
GROUP BY ALL
