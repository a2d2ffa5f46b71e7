-- Each rating with the mark that it must exceed: the greatest time of any earlier load.
WITH offered AS (
    SELECT userid AS user_id, movieid AS movie_id, rating, $epoch(unix_time) AS rating_timestamp,
        loaded_at
    FROM movie_ratings
    WHERE isfinite(rating)
)
SELECT *, (SELECT max(rating_timestamp) FROM offered WHERE loaded_at < this.loaded_at) AS mark
FROM offered AS this
