SELECT $whole(f[1]) AS order_line_id, $whole(f[2]) AS order_id_fk, $whole(f[3]) AS menu_id_fk,
    $decimal(f[4], 12, 2) AS qty, $decimal(f[5], 12, 2) AS unit_price_inr,
    $decimal(f[6], 14, 2) AS line_total_inr, $time(f[7]) AS created_ts, $time(f[8]) AS updated_ts,
    src_file, loaded_at, row_no
FROM food_records
WHERE feed = 'order-items' AND order_line_id IS NOT NULL AND order_id_fk IS NOT NULL
    AND menu_id_fk IS NOT NULL
