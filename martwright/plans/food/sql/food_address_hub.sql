SELECT DISTINCT ON (address_id) * EXCLUDE (loaded_at, row_no)
FROM accepted_addresses
ORDER BY loaded_at DESC, row_no DESC
