"""Rentals: a wide table, three snapshots and a fact table built from staged bookings, listings and hosts."""
