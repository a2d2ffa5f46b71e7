SELECT booking_status, count(*) AS n_records FROM hotel_bronze_load GROUP BY ALL
