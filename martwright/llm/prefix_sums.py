"""Compute running totals without moving an entire group into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, zeroifnull


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_column: str,
    value: Column,
    group_columns: Sequence[str],
    block_columns: Sequence[str],
    order_columns: Sequence[str],
) -> DataFrame:
    """Add ``output_column``, the sum of ``value`` over preceding rows with the same ``group_columns``.

    Rows are ordered by ``block_columns``, then by ``order_columns``. One window runs within each
    block and another over a group's block totals, so the caller's choice of blocks bounds both
    partition sizes. ``df`` is read twice and must be deterministic.
    """
    keys = [*group_columns, *block_columns]
    preceding_rows = (Window.unboundedPreceding, -1)
    group_window = (
        Window.partitionBy(*group_columns)
        .orderBy(*block_columns)
        .rowsBetween(*preceding_rows)
    )
    block_window = (
        Window.partitionBy("_block")
        .orderBy(*order_columns)
        .rowsBetween(*preceding_rows)
    )
    block_totals = df.groupBy(*keys).agg(F.sum(value).alias("_total"))
    block_offsets = block_totals.select(
        struct(*keys).alias("_block"),
        F.sum("_total").over(group_window).alias("_carried"),
    )
    df = df.withColumn("_block", struct(*keys)).join(block_offsets, "_block")
    prefix_sum = zeroifnull("_carried") + zeroifnull(F.sum(value).over(block_window))
    return df.withColumn(output_column, prefix_sum).drop("_block", "_carried")
