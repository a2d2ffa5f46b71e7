-- The loads of the tag table, numbered, each with the time of the next.
SELECT loaded_at, row_number() OVER (ORDER BY loaded_at) AS extract_no,
    lead(loaded_at) OVER (ORDER BY loaded_at) AS next_load
FROM movie_tags
GROUP BY loaded_at
