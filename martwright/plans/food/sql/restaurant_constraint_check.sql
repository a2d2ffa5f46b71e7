WITH verdicts AS (
    SELECT row_no, unnest([
        ('restaurantid', f[1], CASE
            WHEN f[1] IS NULL THEN 'null' WHEN $whole(f[1]) IS NULL THEN 'unreadable' END),
        ('name', f[2], CASE
            WHEN f[2] IS NULL THEN 'null' WHEN length(f[2]) > 120 THEN 'too_long' END),
        ('cuisinetype', f[3], if(length(f[3]) > 80, 'too_long', NULL)),
        ('pricing_for_2', f[4], if($decimal(f[4], 12, 2) IS NULL, 'unreadable', NULL)),
        ('restaurant_phone', f[5], if(length(f[5]) > 20, 'too_long', NULL)),
        ('operatinghours', f[6], if(length(f[6]) > 200, 'too_long', NULL)),
        ('locationid', f[7], if($whole(f[7]) IS NULL, 'unreadable', NULL)),
        ('activeflag', f[8], if(length(f[8]) > 10, 'too_long', NULL)),
        ('openstatus', f[9], if(length(f[9]) > 20, 'too_long', NULL)),
        ('locality', f[10], if(length(f[10]) > 120, 'too_long', NULL)),
        ('restaurant_address', f[11], if(length(f[11]) > 500, 'too_long', NULL)),
        ('latitude', f[12], if($decimal(f[12], 10, 6) IS NULL, 'unreadable', NULL)),
        ('longitude', f[13], if($decimal(f[13], 10, 6) IS NULL, 'unreadable', NULL))
    ]) AS verdict
    FROM food_records
    WHERE feed = 'restaurant'
)
SELECT row_no, verdict[1] AS column_name, verdict[3] AS violation, verdict[2] AS bad_value
FROM verdicts
WHERE violation = 'null' OR (violation IS NOT NULL AND bad_value IS NOT NULL)
