SELECT userid AS user_id, movieid AS movie_id, tag, $epoch(unix_time) AS tag_timestamp
FROM movie_tags
QUALIFY loaded_at = max(loaded_at) OVER ()
