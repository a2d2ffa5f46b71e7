WITH winners AS (
    SELECT DISTINCT ON (location_id, loaded_at) *,
        [coalesce(attribute, '') FOR attribute IN [
            city, state, state_iso, postal_code, is_active
        ]] AS compared
    FROM accepted_locations
    ORDER BY row_no DESC
), openers AS (
    SELECT * FROM winners
    QUALIFY compared IS DISTINCT FROM
        lag(compared) OVER (PARTITION BY location_id ORDER BY loaded_at)
)
SELECT * EXCLUDE (row_effective_ts, row_updated_ts, src_file, loaded_at, row_no, compared),
    loaded_at AS eff_start_ts,
    lead(loaded_at) OVER (PARTITION BY location_id ORDER BY loaded_at) AS eff_end_ts,
    eff_end_ts IS NULL AS is_current_row
FROM openers
