SELECT DISTINCT userid, movieid, tag, sha1(userid::TEXT || movieid || tag) AS concat_digest,
    md5(array_to_string(
        [coalesce(part, '_null_') FOR part IN [userid::TEXT, movieid::TEXT, tag]], '-'
    )) AS surrogate_key
FROM movie_tags
