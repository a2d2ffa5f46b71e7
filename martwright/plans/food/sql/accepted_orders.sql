SELECT $whole(f[1]) AS order_id, trim(f[2], ' ') AS customer_uid_fk,
    $whole(f[3]) AS restaurant_id_fk, $time(f[4]) AS ordered_at,
    $decimal(f[5], 14, 2) AS order_total_inr, trim(f[6], ' ') AS lifecycle_status,
    trim(f[7], ' ') AS pay_instrument, $utc_time(f[8]) AS created_ts, $utc_time(f[9]) AS updated_ts,
    src_file, loaded_at, row_no
FROM food_records
WHERE feed = 'orders' AND order_id IS NOT NULL
