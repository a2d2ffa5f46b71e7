WITH winners AS (
    SELECT DISTINCT ON (rider_id, loaded_at) *,
        [coalesce(attribute, '') FOR attribute IN [
            rider_name, rider_phone, vehicle_class, coalesce(home_location_id, -1)::TEXT,
            rider_state, gender_code, coalesce(avg_rating, 0)::TEXT
        ]] AS compared
    FROM accepted_agents
    ORDER BY row_no DESC
), openers AS (
    SELECT * FROM winners
    QUALIFY compared IS DISTINCT FROM
        lag(compared) OVER (PARTITION BY rider_id ORDER BY loaded_at)
)
SELECT * EXCLUDE (created_ts, updated_ts, src_file, loaded_at, row_no, compared)
        RENAME (rider_id AS delivery_agent_id, home_location_id AS location_id_fk),
    loaded_at AS eff_start_ts,
    lead(loaded_at) OVER (PARTITION BY rider_id ORDER BY loaded_at) AS eff_end_ts,
    eff_end_ts IS NULL AS is_current_row
FROM openers
