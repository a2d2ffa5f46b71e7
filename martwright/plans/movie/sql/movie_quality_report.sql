WITH results (model, column_name, test_name, failures) AS (
    $nulls(movie_dim_movies, movie_id)
    UNION ALL $nulls(movie_dim_movies, movie_title)
    UNION ALL $nulls(movie_dim_users, user_id)
    UNION ALL $nulls(movie_dim_tags, tag_id)
    UNION ALL $nulls(movie_dim_tags, tag_name)
    UNION ALL $nulls(movie_fact_ratings, user_id)
    UNION ALL $nulls(movie_fact_ratings, movie_id)
    UNION ALL $nulls(movie_fact_ratings, rating)
    UNION ALL $nulls(movie_fact_scores, movie_id)
    UNION ALL $nulls(movie_fact_scores, tag_id)
    UNION ALL $nulls(movie_fact_scores, relevance_score)
    UNION ALL
    SELECT 'movie_fact_ratings', 'movie_id', 'relationships', count(movie_id)
    FROM movie_fact_ratings ANTI JOIN movie_dim_movies USING (movie_id)
    UNION ALL
    SELECT 'movie_fact_scores', '*', 'no_nulls', count(*)
    FROM movie_fact_scores
    WHERE movie_id IS NULL OR tag_id IS NULL OR relevance_score IS NULL
)
SELECT *, failures > 0 AS should_warn, failures > 0 AS should_error FROM results
