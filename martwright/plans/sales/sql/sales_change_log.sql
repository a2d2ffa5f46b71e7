WITH load_ends AS (
    SELECT DISTINCT ON (sale_date, loaded_at) sale_date, loaded_at,
        if(is_present, [sale_amount], NULL) AS new
    FROM sales_states
    ORDER BY row_no DESC
), changed AS (
    SELECT *, lag(new) OVER (PARTITION BY sale_date ORDER BY loaded_at) AS old
    FROM load_ends
    QUALIFY old IS DISTINCT FROM new
)
SELECT loaded_at, sale_date, old[1] AS sale_amount, 'DELETE' AS change_action,
    new IS NOT NULL AS is_update
FROM changed
WHERE old IS NOT NULL
UNION ALL
SELECT loaded_at, sale_date, new[1], 'INSERT', old IS NOT NULL FROM changed WHERE new IS NOT NULL
