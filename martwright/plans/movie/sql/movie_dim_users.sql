SELECT user_id FROM movie_stage_ratings UNION SELECT user_id FROM movie_stage_tags
