WITH offered AS (
    SELECT feed, loaded_at, count(*) AS records FROM food_records GROUP BY ALL
), taken AS (
    SELECT feed, loaded_at, count(*) AS accepted FROM accepted_keys GROUP BY ALL
)
SELECT feed, loaded_at AS ingested_at, records, records - coalesce(accepted, 0) AS rejected
FROM offered LEFT JOIN taken USING (feed, loaded_at)
