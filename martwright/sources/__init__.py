"""Data sources and sinks: source tables, staged CSV files and persisted tables."""
