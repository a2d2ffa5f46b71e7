SELECT user_id, movie_id, rating, rating_timestamp
FROM rating_offers
WHERE mark IS NULL OR rating_timestamp > mark
