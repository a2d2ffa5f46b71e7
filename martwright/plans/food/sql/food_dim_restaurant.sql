WITH winners AS (
    SELECT DISTINCT ON (restaurant_id, loaded_at) *,
        [coalesce(attribute, '') FOR attribute IN [
            brand_name, cuisine_family, coalesce(price_for_two_inr, 0)::TEXT, contact_phone,
            hours_text, coalesce(location_id_fk, -1)::TEXT, is_active, open_state, neighborhood,
            full_address, coalesce(lat, 0)::TEXT, coalesce(lon, 0)::TEXT
        ]] AS compared
    FROM accepted_restaurants
    ORDER BY row_no DESC
), openers AS (
    SELECT * FROM winners
    QUALIFY compared IS DISTINCT FROM
        lag(compared) OVER (PARTITION BY restaurant_id ORDER BY loaded_at)
)
SELECT * EXCLUDE (created_ts, updated_ts, src_file, loaded_at, row_no, compared)
        REPLACE ('[phone redacted]' AS contact_phone),
    loaded_at AS eff_start_ts,
    lead(loaded_at) OVER (PARTITION BY restaurant_id ORDER BY loaded_at) AS eff_end_ts,
    eff_end_ts IS NULL AS is_current_row
FROM openers
