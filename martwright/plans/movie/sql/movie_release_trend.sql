SELECT year(release_date)::INT AS release_year, count(DISTINCT movieid) AS movies_released
FROM movie_masters
WHERE feed = 'release'
GROUP BY ALL
