"""Sequence key generation without a global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from martwright.functions.hashing import hash_key
from martwright.functions.sql import column_list, quoted
from martwright.operators.frames import columns_except

SEQUENCE_BUCKETS = 2**16
KEYS_PER_BLOCK = 2**40


def assign_sequence_keys(
    df: DataFrame,
    keys: Sequence[str],
    sequence_key: str,
    block: int,
    lanes: int = SEQUENCE_BUCKETS,
) -> DataFrame:
    """Assign a new, positive ``sequence_key`` to every row that does not have one.

    Each load of a table uses its own zero-based ``block`` of the sequence, so its keys exceed all
    earlier ones without reading the table. ``df`` must have one row per business key. Rows are
    hashed into ``lanes`` buckets, and bucket ``i`` assigns ``i + 1``, ``i + 1 + lanes`` and so on
    within the block. Buckets are numbered independently and in parallel. The result is
    deterministic, so a retried task or run assigns the same keys. As with a database sequence, the
    values can have gaps.
    """
    existing_key = quoted(sequence_key) if sequence_key in df.columns else "NULL"
    bucket = f"pmod({hash_key(*keys)}, {lanes})"
    row_index = (
        f"row_number() OVER (PARTITION BY {bucket} ORDER BY {column_list(keys)}) - 1L"
    )
    new_key = f"{block * KEYS_PER_BLOCK} + ({row_index}) * {lanes} + {bucket} + 1"
    other_cols = map(quoted, columns_except(df, sequence_key))
    return df.selectExpr(
        f"coalesce({existing_key}, {new_key}) AS {quoted(sequence_key)}", *other_cols
    )
