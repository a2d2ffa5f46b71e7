SELECT * EXCLUDE (run, is_final) FROM listing_states WHERE is_final
