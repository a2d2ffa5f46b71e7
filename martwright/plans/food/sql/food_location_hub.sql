SELECT DISTINCT ON (location_id) * EXCLUDE (src_file, loaded_at, row_no) REPLACE (
    first(row_effective_ts) OVER (PARTITION BY location_id ORDER BY loaded_at, row_no DESC)
        AS row_effective_ts
)
FROM accepted_locations
ORDER BY loaded_at DESC, row_no DESC
