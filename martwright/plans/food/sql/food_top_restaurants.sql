SELECT row_number() OVER (
        ORDER BY total_revenue DESC NULLS FIRST, restaurant_name, delivery_status NULLS LAST
    )::INT AS place,
    year, month, restaurant_name, * EXCLUDE (year, month, restaurant_name)
FROM food_restaurant_monthly
WHERE (year, month) = (SELECT max((year, month)) FROM food_active_months)
QUALIFY place <= 10
