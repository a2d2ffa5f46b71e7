WITH typed AS (
    SELECT $whole(f[1]) AS location_id, trim(f[2], ' ') AS city, trim(f[3], ' ') AS sent_state,
        trim(f[4], ' ') AS postal_code, trim(f[5], ' ') AS is_active,
        $time_like(f[6], '.{10} .{8}') AS row_effective_ts,
        $time_like(f[7], '.{10} .{8}') AS row_updated_ts,
        f[7] AS modified_text, src_file, loaded_at, row_no
    FROM food_records
    WHERE feed = 'location'
)
SELECT location_id, city, if(code = 'DL', 'New Delhi', sent_state) AS state,
    coalesce(code, 'UN') AS state_iso,
    state_iso IN ('DL', 'CH', 'PY', 'JK') AS is_union_territory,
    state_iso || city IN ('DLNew Delhi', 'MHMumbai') AS is_state_capital_city,
    coalesce(tier, 'TIER_3_OR_BELOW') AS market_tier,
    postal_code, is_active, row_effective_ts, row_updated_ts, src_file, loaded_at, row_no
FROM typed LEFT JOIN state_codes USING (sent_state) LEFT JOIN city_tiers USING (city)
WHERE location_id || city || sent_state || postal_code || is_active || row_effective_ts IS NOT NULL
    AND (modified_text IS NULL OR row_updated_ts IS NOT NULL)
