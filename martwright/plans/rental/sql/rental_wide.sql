SELECT * EXCLUDE (run, is_final) FROM wide_states WHERE is_final
