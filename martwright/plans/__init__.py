"""Five complete warehouses, and audits across them, composed from the operators.

Each package has a ``queries`` module of functions that take a session and the folder of source
tables, and a ``sql`` folder that states their results independently, for the tests.
"""
