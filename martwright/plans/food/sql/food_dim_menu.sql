WITH winners AS (
    SELECT DISTINCT ON (menu_id, loaded_at) *,
        [coalesce(attribute, '') FOR attribute IN [
            restaurant_id_fk::TEXT, dish_title, dish_blurb, list_price_inr::TEXT, menu_section,
            coalesce(is_offered, false)::TEXT, diet_tag
        ]] AS compared
    FROM accepted_menus
    ORDER BY row_no DESC
), openers AS (
    SELECT * FROM winners
    QUALIFY compared IS DISTINCT FROM
        lag(compared) OVER (PARTITION BY menu_id ORDER BY loaded_at)
)
SELECT * EXCLUDE (created_ts, updated_ts, src_file, loaded_at, row_no, compared),
    loaded_at AS eff_start_ts,
    lead(loaded_at) OVER (PARTITION BY menu_id ORDER BY loaded_at) AS eff_end_ts,
    eff_end_ts IS NULL AS is_current_row
FROM openers
