WITH changes AS (
    SELECT menu_id, eff_start_ts AS changed_at, restaurant_id_fk AS restaurant_id, dish_title,
        lag(list_price_inr) OVER in_time AS old_price, list_price_inr AS new_price,
        min(eff_start_ts) OVER in_time AS listed_at
    FROM food_dim_menu
    WINDOW in_time AS (PARTITION BY menu_id ORDER BY eff_start_ts)
    QUALIFY old_price <> new_price
), periods AS (
    SELECT * EXCLUDE (listed_at), coalesce(lag(changed_at) OVER in_time, listed_at) AS old_price_since,
        lead(changed_at) OVER in_time AS new_price_until
    FROM changes
    WINDOW in_time AS (PARTITION BY menu_id ORDER BY changed_at)
), sold AS (
    SELECT menu_id, quantity, ordered_at
    FROM food_fact_order_line JOIN food_order_header USING (order_id)
    WHERE delivery_status = 'Delivered'
)
SELECT periods.*,
    coalesce(sum(quantity) FILTER (ordered_at >= old_price_since AND ordered_at < changed_at), 0)
        ::DECIMAL(22, 2) AS units_before,
    coalesce(sum(quantity) FILTER (
        ordered_at >= changed_at AND ordered_at < coalesce(new_price_until, 'infinity')
    ), 0)::DECIMAL(22, 2) AS units_after
FROM periods LEFT JOIN sold ON sold.menu_id = periods.menu_id
GROUP BY ALL
