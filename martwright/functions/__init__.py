"""Macros that build native Spark SQL expressions.

Each macro takes and returns SQL strings for use in ``selectExpr``, ``where`` or ``expr``. A string
needs one JVM call, whereas a ``Column`` needs a dozen per operator, which adds seconds to a plan
that casts a hundred fields. No expression uses a Python UDF or depends on the session time zone.
"""
