SELECT row_number() OVER (ORDER BY average_rating DESC, movie_id, movie_title NULLS LAST)::INT
        AS place,
    movie_id, movie_title, average_rating, total_ratings
FROM (
    SELECT movie_id, sum(rating) / count(*) AS average_rating, count(*) AS total_ratings
    FROM movie_fact_ratings
    GROUP BY ALL
) JOIN movie_dim_movies USING (movie_id)
WHERE total_ratings > 100
QUALIFY place <= 20
