"""Deterministic hash keys and digests over multiple columns."""

from __future__ import annotations

from martwright.functions.sql import Sql, literal, quoted


def hash_key(*columns: str) -> Sql:
    """Build a non-null 64-bit hash key that distinguishes ``(1, 23)`` from ``(12, 3)``.

    ``xxhash64`` skips nulls, so each value is followed by its null flag. The probability of any
    collision among 100 million keys is about 0.03%; add a uniqueness check where that matters.
    """
    hash_args = ", ".join(
        f"{column}, isnull({column})" for column in map(quoted, columns)
    )
    return f"xxhash64({hash_args})"


def surrogate_key(*columns: str, null_marker: str = "_null_") -> Sql:
    """Return the hex MD5 of the values joined by ``-``, replacing nulls with ``null_marker``."""
    exprs = ", ".join(
        f"coalesce(string({quoted(name)}), {literal(null_marker)})" for name in columns
    )
    return f"md5(concat_ws('-', {exprs}))"


def concat_digest(*columns: str) -> Sql:
    """Return the hex SHA-1 of the concatenated values, or null if any value is null."""
    exprs = ", ".join(f"string({quoted(name)})" for name in columns)
    return f"sha1(concat({exprs}))"
