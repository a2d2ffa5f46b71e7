WITH winners AS (
    SELECT DISTINCT ON (customer_uid, loaded_at) *,
        [coalesce(attribute, '') FOR attribute IN [
            full_name, phone, email_addr, auth_channel, gender_code, prefs_text,
            coalesce(birth_date::TEXT, '1900-01-01'), coalesce(anniversary_date::TEXT, '1900-01-01')
        ]] AS compared
    FROM accepted_customers
    ORDER BY row_no DESC
), openers AS (
    SELECT * FROM winners
    QUALIFY compared IS DISTINCT FROM
        lag(compared) OVER (PARTITION BY customer_uid ORDER BY loaded_at)
)
SELECT * EXCLUDE (created_ts, updated_ts, src_file, loaded_at, row_no, compared)
        RENAME (customer_uid AS customer_id),
    loaded_at AS eff_start_ts,
    lead(loaded_at) OVER (PARTITION BY customer_uid ORDER BY loaded_at) AS eff_end_ts,
    eff_end_ts IS NULL AS is_current_row
FROM openers
