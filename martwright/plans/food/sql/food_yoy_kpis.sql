SELECT this.*,
    (this.total_revenue - prior.total_revenue)::DECIMAL(25, 2) AS total_revenue_delta,
    this.total_orders - prior.total_orders AS total_orders_delta,
    (this.avg_revenue_per_order - prior.avg_revenue_per_order)::DECIMAL(25, 2)
        AS avg_revenue_per_order_delta,
    (this.avg_revenue_per_item - prior.avg_revenue_per_item)::DECIMAL(25, 2)
        AS avg_revenue_per_item_delta,
    (this.max_order_value - prior.max_order_value)::DECIMAL(15, 2) AS max_order_value_delta,
    this.year = (SELECT max(year) FROM food_yearly_kpis) AS is_latest
FROM food_yearly_kpis AS this LEFT JOIN food_yearly_kpis AS prior ON prior.year = this.year - 1
