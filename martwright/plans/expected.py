"""Independent DuckDB reference SQL that defines the expected result of each query.

Each file in a warehouse's ``sql`` directory is one SELECT, named after its result, that can
reference source tables and other files by name. It can also apply `SQL_MACROS` to a column, as in
``$whole(orderid)``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

# `#0` is a macro's first argument and `#1` the rest. A macro may call those defined below it.
SQL_MACROS = {
    "kpis": """
        sum(#0)::DECIMAL(24, 2) AS total_revenue,
        count(DISTINCT order_id) AS total_orders,
        $revenue_per(#0, DISTINCT order_id) AS avg_revenue_per_order,
        $revenue_per(#0, *) AS avg_revenue_per_item,
        max(#0) AS max_order_value""",
    "revenue_per": """
        (sign(sum(#0)) * ((abs(sum(#0)) * 200)::HUGEINT // count(#1) + 1) // 2 * 0.01)
            ::DECIMAL(24, 2)""",
    "nulls": "SELECT '#0', '#1', 'not_null', count(*) - count(#1) FROM #0",
    "catalog": """
        SELECT '#0' AS table_name, name AS column_name, (cid + 1)::INT AS column_index,
            CASE type
                WHEN 'VARCHAR' THEN 'string'
                WHEN 'INTEGER' THEN 'int'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(type)
            END AS data_type,
            (SELECT count(*) FROM #0) AS row_count, nulls AS null_count
        FROM pragma_table_info('#0')
        JOIN (SELECT count(*) - count(COLUMNS(*)) FROM #0) UNPIVOT (nulls FOR name IN (COLUMNS(*)))
            USING (name)""",
    "text": r"nullif(nullif(nullif(#0, ''), 'NULL'), '\N')",
    "value": "nullif(nullif(nullif(#0, ''), 'NULL'), 'null')",
    "whole": "try_cast($decimal(#0, 38, 0) AS BIGINT)",
    "decimal": r"""
        CASE WHEN regexp_full_match(#0, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(#0, ' ') AS DECIMAL(#1))
        END""",
    "date": r"""
        CASE WHEN regexp_full_match(#0, ' *(\d\d?/\d\d?/|\d\d?-[A-Za-z]{3}-)\d{4} *')
                AND NOT contains(#0, '0000')
            THEN try_strptime(trim(#0, ' '), ['%m/%d/%Y', '%d-%b-%Y'])::DATE
            ELSE $iso_date(#0)
        END""",
    "iso_date": r"""
        CASE WHEN regexp_full_match(#0, ' *\d{4}-\d\d-\d\d *') AND NOT contains(#0, '0000')
            THEN try_cast(trim(#0, ' ') AS DATE)
        END""",
    "utc_time": "($time(#0) - coalesce(try_cast($offset(#0) AS INTERVAL), INTERVAL 0 MINUTE))",
    "offset": r"replace(nullif(regexp_extract(#0, '([+-]\d\d:\d\d) *$', 1), ''), '+', '') || ':00'",
    "time_like": "CASE WHEN regexp_full_match(trim(#0, ' '), #1) THEN $time(#0) END",
    "time": r"""
        CASE WHEN regexp_full_match(#0, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                    || '(\.\d{1,9})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)? *')
                AND NOT starts_with(trim(#0, ' '), '0000')
            THEN try_cast(regexp_extract(#0, '\S{10}([ T]\S{8}(\.\d{1,6})?)?') AS TIMESTAMP)
        END""",
    "epoch": """
        CASE WHEN #0 BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(#0 * 1000000) END""",
    "title": """
        array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN $words(#0) || ['']], '')""",
    "words": r"""
        regexp_extract_all(trim(#0, ' '), '(?s)[^\t-\r !?@"^#$&~_,.:;+*%/|\\\[\](){}<>-]+|.')""",
}


def _expand_macros(sql: str) -> str:
    for name, body in SQL_MACROS.items():
        sql = re.sub(
            rf"\${name}\(([^,()]+)(?:, ('[^']*'|[^()]+))?\)",
            lambda match, body=body: body.replace("#0", match[1]).replace(
                "#1", match[2] or ""
            ),
            sql,
        )
    return sql


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: _expand_macros(file.read_text()) for file in files}


def _resolve_dependencies(query: str, resolved: dict[str, str]) -> dict[str, str]:
    """Add the transitive dependencies of ``query`` to ``resolved`` in topological order."""
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
        if name in _load_statements() and name not in resolved:
            _resolve_dependencies(_load_statements()[name], resolved)[
                name
            ] = _load_statements()[name]
    return resolved


def build_standalone_sql(query: str) -> str:
    """Inline the dependencies of ``query`` as CTEs so that it needs only the source tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{body})"
        for name, body in _resolve_dependencies(query, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def get_expected_sql(name: str) -> str:
    """Return the named SQL file's query, made self-contained by `build_standalone_sql`."""
    return build_standalone_sql(_load_statements()[name])
