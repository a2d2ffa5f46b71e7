SELECT DISTINCT ON (delivery_id, order_id_fk, rider_id_fk) * EXCLUDE (loaded_at, row_no)
FROM accepted_deliveries
ORDER BY loaded_at DESC, row_no DESC
