SELECT movie_id, movie_title, genres, tag_name, relevance_score
FROM movie_dim_movies
LEFT JOIN movie_fact_scores USING (movie_id)
LEFT JOIN movie_dim_tags USING (tag_id)
