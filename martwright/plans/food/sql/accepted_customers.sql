SELECT trim(f[1], ' ') AS customer_uid, trim(f[2], ' ') AS full_name, trim(f[3], ' ') AS phone,
    trim(f[4], ' ') AS email_addr, trim(f[5], ' ') AS auth_channel, trim(f[6], ' ') AS gender_code,
    $iso_date(f[7]) AS birth_date, $iso_date(f[8]) AS anniversary_date,
    trim(f[9], ' ') AS prefs_text,
    $time_like(f[10], '.{10}T.{8}[.\d]{0,7}') AS created_ts,
    $time_like(f[11], '.{10}T.{8}[.\d]{0,7}') AS updated_ts,
    src_file, loaded_at, row_no
FROM food_records
WHERE feed = 'customer' AND customer_uid IS NOT NULL AND full_name IS NOT NULL
