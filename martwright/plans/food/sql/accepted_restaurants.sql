SELECT $whole(f[1]) AS restaurant_id, f[2] AS brand_name, f[3] AS cuisine_family,
    $decimal(f[4], 12, 2) AS price_for_two_inr, f[5] AS contact_phone, f[6] AS hours_text,
    $whole(f[7]) AS location_id_fk, f[8] AS is_active, f[9] AS open_state, f[10] AS neighborhood,
    f[11] AS full_address, $decimal(f[12], 10, 6) AS lat, $decimal(f[13], 10, 6) AS lon,
    $time_like(f[14], '.{10} .{8}[.\d]*') AS created_ts,
    $time_like(f[15], '.{10} .{8}[.\d]*') AS updated_ts,
    src_file, loaded_at, row_no
FROM food_records
WHERE feed = 'restaurant' AND restaurant_id IS NOT NULL AND brand_name IS NOT NULL
