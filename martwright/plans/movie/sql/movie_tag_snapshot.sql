-- A spell is a run of consecutive extracts that have a key. In it, each new greatest time opens a
-- version, and the extract after it closes the last one.
WITH seen AS (
    SELECT userid AS user_id, movieid AS movie_id, tag, loaded_at,
        max($epoch(unix_time)) AS tagged_at
    FROM movie_tags
    WHERE userid IS NOT NULL AND movieid IS NOT NULL AND tag IS NOT NULL
    GROUP BY ALL
    HAVING tagged_at IS NOT NULL
), spells AS (
    SELECT *,
        extract_no - row_number() OVER (PARTITION BY user_id, movie_id, tag ORDER BY loaded_at)
            AS spell
    FROM seen JOIN tag_extracts USING (loaded_at)
), openers AS (
    SELECT *, first(next_load) OVER (in_spell ORDER BY loaded_at DESC) AS spell_end
    FROM spells
    WINDOW in_spell AS (PARTITION BY user_id, movie_id, tag, spell)
    QUALIFY (tagged_at > max(tagged_at) OVER (
        in_spell ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT FALSE
)
SELECT md5(user_id || '-' || movie_id || '-' || tag) AS row_key, user_id, movie_id, tag,
    tagged_at AS valid_from,
    coalesce(
        lead(tagged_at) OVER (PARTITION BY user_id, movie_id, tag, spell ORDER BY loaded_at),
        spell_end
    ) AS valid_to,
    loaded_at AS opened_at
FROM openers
