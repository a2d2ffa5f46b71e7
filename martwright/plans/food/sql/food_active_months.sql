SELECT DISTINCT year, month
FROM food_restaurant_monthly
WHERE year = (SELECT max(year) FROM food_yearly_kpis)
