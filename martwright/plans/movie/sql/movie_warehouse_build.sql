SELECT 'staging' AS layer, 'src_ratings' AS table_name, count(*) AS row_count FROM movie_ratings
UNION ALL SELECT 'staging', 'src_tags', count(*) FROM movie_stage_tags
UNION ALL SELECT 'staging', 'src_genome_scores', count(*) FROM movie_genome_scores
UNION ALL SELECT 'staging', 'src_movies', count(*) FROM movie_masters WHERE feed = 'movie'
UNION ALL SELECT 'staging', 'src_links', count(*) FROM movie_masters WHERE feed = 'link'
UNION ALL SELECT 'staging', 'src_genome_tags', count(*) FROM movie_masters WHERE feed = 'genome_tag'
UNION ALL SELECT 'staging', 'release_dates', count(*) FROM movie_masters WHERE feed = 'release'
UNION ALL SELECT 'model', 'movie_dim_movies', count(*) FROM movie_dim_movies
UNION ALL SELECT 'model', 'movie_dim_users', count(*) FROM movie_dim_users
UNION ALL SELECT 'model', 'movie_dim_tags', count(*) FROM movie_dim_tags
UNION ALL SELECT 'model', 'movie_fact_scores', count(*) FROM movie_fact_scores
UNION ALL SELECT 'model', 'movie_fact_ratings', count(*) FROM movie_fact_ratings
UNION ALL SELECT 'model', 'movie_with_tags', count(*) FROM movie_with_tags
UNION ALL SELECT 'model', 'movie_release_mart', count(*) FROM movie_release_mart
UNION ALL SELECT 'model', 'movie_tag_snapshot', count(*) FROM movie_tag_snapshot
