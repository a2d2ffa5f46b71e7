SELECT year, month, strftime(make_date(year, month, 1), '%b') AS month_label,
    total_revenue::DECIMAL(18, 2) AS total_revenue
FROM food_monthly_kpis
WHERE year = (SELECT max(year) FROM food_yearly_kpis)
