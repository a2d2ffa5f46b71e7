SELECT feed, src_file, loaded_at AS modified_at, ends_with(src_file, '.gz') AS is_compressed,
    count(*) - if(feed = 'hotel', 1, 0) AS record_count
FROM (
    SELECT feed, src_file, loaded_at FROM food_records
    UNION ALL
    SELECT 'hotel', src_file, loaded_at FROM hotel_csv_lines
)
GROUP BY feed, src_file, loaded_at
