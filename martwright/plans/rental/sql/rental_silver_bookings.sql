SELECT * EXCLUDE (run, is_final) FROM booking_states WHERE is_final
