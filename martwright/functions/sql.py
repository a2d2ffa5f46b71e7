"""Build SQL strings for identifiers, literals and predicates."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime

# A Spark SQL expression string, which may be a plain column name.
Sql = str


def quoted(name: str) -> Sql:
    """Quote a column name with backticks so it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def column_list(columns: Iterable[str]) -> Sql:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, columns))


def struct_of(columns: Iterable[str]) -> Sql:
    """Pack columns into a struct, which compares field by field with nulls first."""
    return f"struct({column_list(columns)})"


def literal(value: str | float | bool | date | datetime | None) -> Sql:
    """Render a Python value as a SQL literal. A ``datetime`` becomes a ``timestamp_ntz``."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # An unescaped "${name}" would trigger Spark's variable substitution.
        return "'" + re.sub(r"['\\]|(?<=\$)\{", r"\\\g<0>", value) + "'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value}'"
    if isinstance(value, date):
        return f"DATE'{value}'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def literals(values: Iterable) -> Sql:
    """Return a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def all_of(conditions: Iterable[Sql]) -> Sql:
    """Combine conditions with AND; true if there are none."""
    return "(" + (" AND ".join(f"({cond})" for cond in conditions) or "true") + ")"


def any_of(conditions: Iterable[Sql]) -> Sql:
    """Combine conditions with OR; false if there are none."""
    return "(" + (" OR ".join(f"({cond})" for cond in conditions) or "false") + ")"


def all_not_null(columns: Iterable[str]) -> Sql:
    """Check that no column is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return all_of(f"{quoted(name)} IS NOT NULL" for name in columns)


def first_matching_label(
    conditions: Mapping[str, Sql], default: str | None = None
) -> Sql:
    """Return the label of the first true condition, or ``default`` if none match."""
    cases = " ".join(
        f"WHEN {cond} THEN {literal(label)}" for label, cond in conditions.items()
    )
    return f"CASE {cases} ELSE {literal(default)} END" if cases else literal(default)


def evaluate_once(*exprs: Sql) -> Sql:
    """Project expensive aliased expressions so they are not recomputed downstream.

    Catalyst inlines a projected expression into every filter that references it, doubling the cost
    of a parsing scan. It never inlines generator output, and this generator yields a single row.
    """
    return f"inline(array(struct({', '.join(exprs)})))"
