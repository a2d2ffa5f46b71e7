SELECT * REPLACE ('[phone redacted]' AS phone, '[email redacted]' AS email_addr)
FROM food_stream_customer_history
