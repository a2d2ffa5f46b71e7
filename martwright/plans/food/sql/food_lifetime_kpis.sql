WITH totals AS (
    SELECT sum(total_revenue)::DECIMAL(34, 2) AS lifetime_revenue,
        coalesce(sum(total_orders), 0)::BIGINT AS lifetime_orders,
        max(max_order_value) AS peak_line_value,
        abs(lifetime_revenue * 100)::BIGINT AS cents,
        (cents + 4 + cents // 10 % 2) // 10 AS tenths
    FROM food_yearly_kpis
)
SELECT lifetime_revenue, lifetime_orders, peak_line_value,
    format('INR {}{:,}.{}', if(lifetime_revenue < 0 AND tenths > 0, '-', ''), tenths // 10,
        tenths % 10) AS revenue_label
FROM totals
