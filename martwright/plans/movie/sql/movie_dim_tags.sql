SELECT tagid AS tag_id, $title(tag) AS tag_name FROM movie_masters WHERE feed = 'genome_tag'
