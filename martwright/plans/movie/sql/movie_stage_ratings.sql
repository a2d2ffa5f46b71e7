SELECT userid AS user_id, movieid AS movie_id, rating, $epoch(unix_time) AS rating_timestamp
FROM movie_ratings
