SELECT $whole(f[1]) AS address_id, trim(f[2], ' ') AS customer_uid_fk, f[3] AS flat_no,
    f[4] AS house_no, f[5] AS floor_label, f[6] AS tower_block, f[7] AS near_landmark,
    f[8] AS area_locality, f[9] AS city_name, f[10] AS state_name, f[11] AS postal_code,
    f[12] AS geo_coords, f[13] AS is_primary, f[14] AS address_kind,
    $time_like(f[15], '.{10}T.{8}') AS created_ts, $time_like(f[16], '.{10}T.{8}') AS updated_ts,
    src_file, loaded_at, row_no
FROM food_records
WHERE feed = 'customer-address' AND address_id IS NOT NULL AND customer_uid_fk IS NOT NULL
