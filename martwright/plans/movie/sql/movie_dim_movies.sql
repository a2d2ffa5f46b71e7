SELECT movieid AS movie_id, $title(title) AS movie_title, string_split(genres, '|') AS genre_array,
    genres
FROM movie_masters
WHERE feed = 'movie'
