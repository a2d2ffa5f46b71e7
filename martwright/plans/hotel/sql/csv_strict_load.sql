WITH loads AS (
    SELECT loaded_at, count(DISTINCT src_file) AS files, count(*) AS lines
    FROM hotel_csv_lines
    GROUP BY loaded_at
), faults AS (
    SELECT loaded_at, count(*) AS malformed FROM hotel_lines WHERE f IS NULL GROUP BY loaded_at
)
SELECT loaded_at, files, coalesce(malformed, 0) AS malformed_lines,
    if(malformed IS NULL, 'loaded', 'aborted') AS outcome,
    if(malformed IS NULL, lines - files, 0) AS rows_landed
FROM loads LEFT JOIN faults USING (loaded_at)
