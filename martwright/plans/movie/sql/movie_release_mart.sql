SELECT user_id, movie_id, rating, rating_timestamp,
    if(release_date IS NULL, 'unknown', 'known') AS release_info_available
FROM movie_fact_ratings LEFT JOIN movie_masters ON feed = 'release' AND movieid = movie_id
