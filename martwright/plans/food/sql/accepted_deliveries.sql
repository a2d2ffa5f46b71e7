SELECT $whole(f[1]) AS delivery_id, $whole(f[2]) AS order_id_fk, $whole(f[3]) AS rider_id_fk,
    trim(f[4], ' ') AS ship_status, trim(f[5], ' ') AS eta_text, $whole(f[6]) AS ship_to_address_id,
    $time(f[7]) AS delivered_ts, $time(f[8]) AS created_ts, $time(f[9]) AS updated_ts,
    src_file, loaded_at, row_no
FROM food_records
WHERE feed = 'delivery' AND delivery_id IS NOT NULL AND order_id_fk IS NOT NULL
    AND rider_id_fk IS NOT NULL AND ship_to_address_id IS NOT NULL
