WITH winners AS (
    SELECT DISTINCT ON (rider_id, loaded_at) *,
        (rider_name, rider_phone, vehicle_class, home_location_id, rider_state, gender_code,
            avg_rating) AS compared
    FROM accepted_agents
    ORDER BY row_no DESC
), writers AS (
    SELECT * FROM winners
    QUALIFY compared IS DISTINCT FROM lag(compared) OVER (PARTITION BY rider_id ORDER BY loaded_at)
)
SELECT DISTINCT ON (rider_id) rider_id AS delivery_agent_id, rider_name, rider_phone, vehicle_class,
    home_location_id AS location_id_fk, rider_state, gender_code, avg_rating, src_file,
    loaded_at AS refined_at, count(*) OVER (PARTITION BY rider_id) - 1 AS update_count
FROM writers
ORDER BY loaded_at DESC
