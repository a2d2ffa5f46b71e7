"""Skew-tolerant joins between large tables and lookup tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from martwright.functions.sql import Sql, all_of, quoted, struct_of
from martwright.operators.frames import select_columns

MAX_SUMMARY_ROWS = 100_000
MAX_BROADCAST_BYTES = 64 * 2**20

_ROW_OVERHEAD_BYTES = 32


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``rows`` to ``lookup_df`` so that adaptive query execution (AQE) can handle skew.

    Spark broadcasts ``lookup_df`` if it is small at runtime, and otherwise splits skewed
    partitions. Splitting requires that both sides come directly from a shuffle and that no
    downstream operator relies on the join's partitioning, so a lookup just grouped by the join key
    would prevent it. Joining on a copy of the key that is opaque to the planner satisfies both
    conditions. Only another lookup on the same key could reuse the partitioning, so join such
    lookup tables to each other first.
    """
    key_aliases = {name: f"_lookup_{index}" for index, name in enumerate(keys)}
    join_condition = all_of(
        f"{_hide_from_optimizer(name)} = {_hide_from_optimizer(key_aliases[name])}"
        for name in keys
    )
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(join_condition), how
    ).drop(*key_aliases.values())


def _hide_from_optimizer(name: str) -> Sql:
    return f"greatest({quoted(name)}, {quoted(name)})"


def broadcast_if_small(summary_df: DataFrame) -> DataFrame:
    """Eagerly evaluate a narrow summary DataFrame and mark it for broadcast if it is small.

    The planner estimates a summary to be as large as its input, and would start shuffling the other
    side of a join before the actual size is known. A large summary is returned unchanged for a
    shuffle join. Row sizes are checked before collection, so the driver never fetches more than
    `MAX_BROADCAST_BYTES`.
    """
    is_small_row = f"{_estimate_row_bytes(summary_df)} <= {MAX_BROADCAST_BYTES // (MAX_SUMMARY_ROWS + 1)}"
    bounded_df = summary_df.selectExpr(
        f"if({is_small_row}, {struct_of(summary_df.columns)}, NULL) AS row"
    )
    arrow_table = (
        bounded_df.limit(MAX_SUMMARY_ROWS + 1)
        .selectExpr("row IS NULL", "row.*")
        .toArrow()
    )
    if arrow_table.num_rows > MAX_SUMMARY_ROWS or any(arrow_table[0].to_pylist()):
        return summary_df
    return broadcast(
        summary_df.sparkSession.createDataFrame(
            arrow_table.remove_column(0), summary_df.schema
        )
    )


def prefilter_by_broadcast(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Filter ``rows`` with a semi join to ``wanted`` if ``wanted`` is small enough to broadcast.

    Otherwise return ``rows`` unchanged, as filtering would cause the shuffle it is meant to avoid.
    """
    size_bytes = wanted.selectExpr(f"sum({_estimate_row_bytes(wanted)})").first()[0]
    if (size_bytes or 0) > MAX_BROADCAST_BYTES:
        return rows
    return rows.join(broadcast(wanted), wanted.columns, "left_semi")


def _estimate_row_bytes(rows: DataFrame) -> Sql:
    lengths = [
        f"zeroifnull(octet_length(string({quoted(name)})))" for name in rows.columns
    ]
    return " + ".join([str(_ROW_OVERHEAD_BYTES), *lengths])


@dataclass(frozen=True)
class JoinSpec:
    """A join that adds ``columns`` from ``table`` to a wide table, matching on ``keys``.

    ``renames`` are applied before the join, so they can also align join key names.
    """

    table: str
    keys: Sequence[str]
    columns: Sequence[str]
    renames: Mapping[str, str] = field(default_factory=dict)


def build_wide_table(
    base_df: DataFrame, tables: Mapping[str, DataFrame], join_specs: Sequence[JoinSpec]
) -> DataFrame:
    """Left-join tables to ``base_df`` in order. A join may use columns added by an earlier one."""
    for spec in join_specs:
        lookup_df = tables[spec.table].withColumnsRenamed(dict(spec.renames))
        base_df = lookup_join(
            base_df,
            select_columns(lookup_df, [*spec.keys, *spec.columns]),
            spec.keys,
            "left",
        )
    return base_df


def left_join_children(
    parents: DataFrame, children: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per parent-child pair, plus a null-padded row for each unmatched parent.

    Spark cannot split skewed partitions on the *right* side of a left join. It can split either
    side of an inner join, so this uses an inner join and adds the unmatched parents separately.
    """
    unmatched_df = lookup_join(
        parents, select_columns(children, keys).distinct(), keys, "left_anti"
    )
    return lookup_join(parents, children, keys).unionByName(
        unmatched_df, allowMissingColumns=True
    )
