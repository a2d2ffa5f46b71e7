WITH openers AS (
    SELECT * EXCLUDE (run)
    FROM (
        SELECT DISTINCT run, listing_id,
            property_type, room_type, city, country, price_per_night_tag, listing_created_at
        FROM wide_states
        WHERE listing_created_at IS NOT NULL
    )
    QUALIFY (listing_created_at > max(listing_created_at) OVER (
        PARTITION BY listing_id ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT FALSE
)
SELECT *, listing_created_at AS valid_from,
    lead(valid_from, 1, TIMESTAMP '9999-12-31') OVER (PARTITION BY listing_id ORDER BY valid_from)
        AS valid_to,
    valid_from AS updated_at
FROM openers
