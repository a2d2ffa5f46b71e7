WITH states AS (
    SELECT loaded_at, userid, movieid, tag, max(unix_time) AS unix_time
    FROM movie_tags
    WHERE userid IS NOT NULL AND movieid IS NOT NULL AND tag IS NOT NULL
    GROUP BY ALL
), carried_over AS (
    SELECT next_load AS loaded_at, userid, movieid, tag, unix_time
    FROM states JOIN tag_extracts USING (loaded_at)
    WHERE next_load IS NOT NULL
), changes AS (
    SELECT *, 'INSERT' AS change_action FROM (FROM states EXCEPT FROM carried_over)
    UNION ALL
    SELECT *, 'DELETE' FROM (FROM carried_over EXCEPT FROM states)
)
SELECT loaded_at, userid, movieid, tag, change_action,
    count(*) OVER (PARTITION BY loaded_at, userid, movieid, tag) = 2 AS is_update, unix_time
FROM changes
