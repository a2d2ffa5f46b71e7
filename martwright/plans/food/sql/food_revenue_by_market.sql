SELECT year(order_date)::INT AS year, quarter(order_date)::INT AS quarter, state_iso, market_tier,
    menu_section, $kpis(subtotal)
FROM food_fact_order_line
JOIN food_dim_location AS place USING (location_id)
JOIN food_dim_menu AS dish USING (menu_id)
WHERE delivery_status = 'Delivered' AND place.is_current_row AND dish.is_current_row
GROUP BY ALL
