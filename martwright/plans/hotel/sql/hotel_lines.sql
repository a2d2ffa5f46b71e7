-- Each line below a header, with its fields if it is well formed.
WITH split AS (
    SELECT loaded_at, src_file, csv_line,
        regexp_extract_all(csv_line || ',', '("([^"]|"")*"|[^",][^,]*|),', 1) AS pieces
    FROM hotel_csv_lines
    QUALIFY row_no > min(row_no) OVER (PARTITION BY loaded_at, src_file)
), unquoted AS (
    SELECT *,
        [if(piece[1] = '"', replace(piece[2:-2], '""', '"'), piece) FOR piece IN pieces] AS fields
    FROM split
)
SELECT loaded_at, src_file,
    CASE WHEN len(pieces) = 13 AND array_to_string(pieces, ',') = csv_line
            AND NOT regexp_matches(csv_line, '[\r\n]')
        THEN [$value(field) FOR field IN fields]
    END AS f
FROM unquoted
