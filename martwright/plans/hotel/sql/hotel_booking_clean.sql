SELECT * EXCLUDE (src_file) REPLACE (
    $title(hotel_city) AS hotel_city,
    $title(customer_name) AS customer_name,
    if(regexp_matches(customer_email, '@.*\.'), lower(trim(customer_email, ' ')), NULL)
        AS customer_email,
    $date(check_in_date) AS check_in_date,
    $date(check_out_date) AS check_out_date,
    $whole(num_guests) AS num_guests,
    abs($whole(total_amount)::DOUBLE) AS total_amount,
    regexp_replace(booking_status, '^(confirmeeed|confirmd)$', 'Confirmed', 'i') AS booking_status
)
FROM hotel_bronze_load AS raw
WHERE $date(raw.check_out_date) >= $date(raw.check_in_date)
    AND (raw.num_guests IS NULL OR $whole(raw.num_guests) IS NOT NULL)
