WITH winners AS (
    SELECT DISTINCT ON (address_id, loaded_at) *,
        [coalesce(attribute, '') FOR attribute IN [
            customer_uid_fk, flat_no, house_no, floor_label, tower_block, near_landmark,
            area_locality, city_name, state_name, postal_code, geo_coords, is_primary, address_kind
        ]] AS compared
    FROM accepted_addresses
    ORDER BY row_no DESC
), openers AS (
    SELECT * FROM winners
    QUALIFY compared IS DISTINCT FROM
        lag(compared) OVER (PARTITION BY address_id ORDER BY loaded_at)
)
SELECT * EXCLUDE (created_ts, updated_ts, src_file, loaded_at, row_no, compared),
    loaded_at AS eff_start_ts,
    lead(loaded_at) OVER (PARTITION BY address_id ORDER BY loaded_at) AS eff_end_ts,
    eff_end_ts IS NULL AS is_current_row
FROM openers
