SELECT DISTINCT ON (rider_id) * EXCLUDE (loaded_at, row_no)
FROM accepted_agents
ORDER BY loaded_at DESC, row_no DESC
