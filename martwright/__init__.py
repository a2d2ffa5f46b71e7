"""Layered PySpark data warehouses: ingestion, cleansing, merges, history, validation, reporting."""

__version__ = "0.1.0"
