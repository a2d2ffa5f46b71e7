SELECT row_number() OVER (ORDER BY count(*) DESC, user_id NULLS LAST)::INT AS place, user_id,
    count(*) AS number_of_ratings, avg(rating) AS average_rating_given
FROM movie_fact_ratings
GROUP BY user_id
QUALIFY place <= 20
