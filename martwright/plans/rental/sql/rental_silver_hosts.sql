SELECT * EXCLUDE (run, is_final) FROM host_states WHERE is_final
