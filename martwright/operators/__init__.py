"""Warehouse operators: pure, storage-independent DataFrame transformations."""
