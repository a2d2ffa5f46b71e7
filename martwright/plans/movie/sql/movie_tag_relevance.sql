WITH names AS (
    SELECT tag_name, avg(round(relevance_score * 10000)) / 10000 AS avg_relevance,
        count(DISTINCT movie_id) AS movies_tagged
    FROM movie_fact_scores JOIN movie_dim_tags USING (tag_id)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY avg_relevance DESC, tag_name NULLS LAST)::INT AS place, *
FROM names
QUALIFY place <= 20
