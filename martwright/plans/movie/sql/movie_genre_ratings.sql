SELECT genre, avg(rating) AS average_rating, count(DISTINCT movie_id) AS total_movies
FROM (SELECT movie_id, unnest(genre_array) AS genre FROM movie_dim_movies)
JOIN movie_fact_ratings USING (movie_id)
GROUP BY ALL
