WITH openers AS (
    SELECT * EXCLUDE (run)
    FROM (
        SELECT DISTINCT run, host_id,
            host_name, host_since, is_superhost, response_rate_quality, host_created_at
        FROM wide_states
        WHERE host_created_at IS NOT NULL
    )
    QUALIFY (host_created_at > max(host_created_at) OVER (
        PARTITION BY host_id ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT FALSE
)
SELECT *, host_created_at AS valid_from,
    lead(valid_from, 1, TIMESTAMP '9999-12-31') OVER (PARTITION BY host_id ORDER BY valid_from)
        AS valid_to,
    valid_from AS updated_at
FROM openers
