SELECT movieid AS movie_id, tagid AS tag_id,
    round(relevance::TEXT::DECIMAL(38, 24), 4)::TEXT::DOUBLE AS relevance_score
FROM movie_genome_scores
WHERE relevance > 0 AND isfinite(relevance)
