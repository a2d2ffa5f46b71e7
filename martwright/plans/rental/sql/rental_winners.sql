-- After each load, the bronze record that each key's silver row comes from.
WITH runs AS (
    SELECT loaded_at AS run FROM rental_bookings UNION SELECT loaded_at FROM rental_masters
)
SELECT DISTINCT ON (run, feed, record_key)
    run, run = (SELECT max(run) FROM runs) AS is_final, feed, row_no
FROM runs JOIN rental_bronze_load ON loaded_at <= run
WHERE record_key IS NOT NULL
ORDER BY created_at DESC NULLS LAST, row_no DESC
