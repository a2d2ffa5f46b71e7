SELECT src_file, f[1] AS booking_id, f[2] AS hotel_id, f[3] AS hotel_city, f[4] AS customer_id,
    f[5] AS customer_name, f[6] AS customer_email, f[7] AS check_in_date, f[8] AS check_out_date,
    f[9] AS room_type, f[10] AS num_guests, f[11] AS total_amount, f[12] AS currency,
    f[13] AS booking_status
FROM hotel_lines
WHERE f IS NOT NULL
