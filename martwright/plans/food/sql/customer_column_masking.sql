SELECT customer_uid, full_name, '[phone redacted]' AS phone, '[email redacted]' AS email_addr,
    auth_channel, '[PII withheld]' AS gender_code, birth_date
FROM customer_hub_upsert
