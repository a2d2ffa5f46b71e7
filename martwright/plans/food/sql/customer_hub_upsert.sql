SELECT DISTINCT ON (customer_uid) * EXCLUDE (loaded_at, row_no), loaded_at AS refined_at
FROM accepted_customers
ORDER BY loaded_at DESC, row_no DESC
