SELECT feed, row_no, record_key, created_at, loaded_at
FROM rental_offers
WHERE mark IS NULL OR created_at > mark
