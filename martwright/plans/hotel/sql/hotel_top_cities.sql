SELECT row_number() OVER (ORDER BY total_revenue DESC, hotel_city NULLS LAST)::INT AS place, *
FROM hotel_city_sales
WHERE total_revenue IS NOT NULL
QUALIFY place <= 5
