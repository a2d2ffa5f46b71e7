SELECT $whole(f[1]) AS rider_id, trim(f[2], ' ') AS rider_name, trim(f[3], ' ') AS rider_phone,
    trim(f[4], ' ') AS vehicle_class, $whole(f[5]) AS home_location_id,
    trim(f[6], ' ') AS rider_state, trim(f[7], ' ') AS gender_code,
    $decimal(f[8], 4, 2) AS avg_rating, $time(f[9]) AS created_ts, $time(f[10]) AS updated_ts,
    src_file, loaded_at, row_no
FROM food_records
WHERE feed = 'delivery-agent' AND rider_id IS NOT NULL AND rider_name IS NOT NULL
    AND rider_phone IS NOT NULL AND vehicle_class IS NOT NULL
