SELECT $whole(f[1]) AS menu_id, $whole(f[2]) AS restaurant_id_fk, trim(f[3], ' ') AS dish_title,
    trim(f[4], ' ') AS dish_blurb, $decimal(f[5], 12, 2) AS list_price_inr,
    trim(f[6], ' ') AS menu_section,
    CASE lower(trim(f[7], ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_offered,
    trim(f[8], ' ') AS diet_tag, $time(f[9]) AS created_ts, $time(f[10]) AS updated_ts,
    src_file, loaded_at, row_no
FROM food_records
WHERE feed = 'menu' AND menu_id IS NOT NULL AND restaurant_id_fk IS NOT NULL
    AND dish_title IS NOT NULL AND list_price_inr IS NOT NULL
