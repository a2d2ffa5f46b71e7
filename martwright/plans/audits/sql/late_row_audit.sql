SELECT feed, loaded_at, mark, count(*) AS offered,
    count(*) FILTER (mark IS NULL OR created_at > mark) AS loaded,
    count(*) FILTER (created_at < mark) AS late,
    count(*) FILTER (created_at = mark) AS tied,
    offered - loaded - late - tied AS undated
FROM (
    SELECT feed, loaded_at, mark, created_at FROM rental_offers
    UNION ALL
    SELECT 'rating', loaded_at, mark, rating_timestamp FROM rating_offers
)
GROUP BY feed, loaded_at, mark
