WITH earlier AS (
    SELECT DISTINCT ON (sale_date) *
    FROM sales_states
    WHERE loaded_at < (SELECT max(loaded_at) FROM daily_sales_changes)
    ORDER BY loaded_at DESC, row_no DESC
)
SELECT earlier.sale_date, earlier.sale_amount,
    CASE
        WHEN live.sale_date IS NULL THEN 'deleted'
        WHEN live.sale_amount IS DISTINCT FROM earlier.sale_amount THEN 'changed'
        ELSE 'same'
    END AS since_then
FROM earlier LEFT JOIN sales_stream_merge AS live ON live.sale_date = earlier.sale_date
WHERE is_present
