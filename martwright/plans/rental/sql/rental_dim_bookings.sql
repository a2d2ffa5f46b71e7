WITH openers AS (
    SELECT * EXCLUDE (run)
    FROM (
        SELECT DISTINCT run, booking_id,
            booking_date, booking_status, created_at
        FROM wide_states
        WHERE created_at IS NOT NULL
    )
    QUALIFY (created_at > max(created_at) OVER (
        PARTITION BY booking_id ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT FALSE
)
SELECT *, created_at AS valid_from,
    lead(valid_from, 1, TIMESTAMP '9999-12-31') OVER (PARTITION BY booking_id ORDER BY valid_from)
        AS valid_to,
    valid_from AS updated_at
FROM openers
