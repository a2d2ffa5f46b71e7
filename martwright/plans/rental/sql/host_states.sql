SELECT run, is_final, host_id, translate(host_name, ' ', '_') AS host_name, host_since,
    is_superhost, response_rate,
    ['POOR', 'FAIR', 'GOOD', 'VERY GOOD'][
        1 + len([bound FOR bound IN [60, 80, 95] IF response_rate > bound])
    ] AS response_rate_quality,
    created_at
FROM rental_winners JOIN rental_masters USING (feed, row_no)
WHERE feed = 'host'
