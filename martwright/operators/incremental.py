"""Incremental loading by high-water mark."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from martwright.functions.sql import Sql, literal, quoted
from martwright.operators.frames import aggregate, select_columns, with_scalar_subquery
from martwright.operators.joins import broadcast_if_small, lookup_join


@dataclass(frozen=True)
class HighWaterMark:
    """Incremental filter that accepts only rows strictly newer than the latest loaded row.

    The first load is accepted in full. In later loads, rows with a timestamp that is null or at or
    before the high-water mark are dropped permanently.

    Attributes:
        time: The SQL expression for a row's timestamp.
        floor: The fallback high-water mark for a non-empty table with only null timestamps.
            Without it, such a table continues to accept loads in full.
    """

    time: Sql
    floor: datetime | None = None

    def new_rows(self, target_df: DataFrame | None, source_df: DataFrame) -> DataFrame:
        """Return the source rows to append. ``target_df`` is None before the first load."""
        if target_df is None:
            return source_df
        watermark = (
            f"if(count(*) > 0, coalesce(max({self.time}), {literal(self.floor)}), NULL)"
        )
        return (
            with_scalar_subquery(source_df, "mark", target_df, watermark)
            .filter(self._passes)
            .drop("mark")
        )

    def marks(self, df: DataFrame, load_col: str) -> DataFrame:
        """Return the ``mark`` that each load's rows must exceed, or null if it is accepted in full.

        Dropped rows never exceed the high-water mark, so it can be derived from each load's maximum
        timestamp without replaying the loads. The window processes only one row per load.
        """
        order_clause = f"ORDER BY {quoted(load_col)}"
        floor = (
            f"if(row_number() OVER ({order_clause}) = 1, {literal(self.floor)}, NULL)"
        )
        preceding_window = (
            f"({order_clause} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        loads_df = aggregate(df, [quoted(load_col)], f"max({self.time}) AS newest")
        loads_df = select_columns(
            loads_df, [load_col], f"coalesce(newest, {floor}) AS newest"
        )
        return broadcast_if_small(
            select_columns(
                loads_df, [load_col], f"max(newest) OVER {preceding_window} AS mark"
            )
        )

    def kept_rows(self, df: DataFrame, load_col: str) -> DataFrame:
        """Return the rows that appending each load in order would keep, without shuffling them."""
        return (
            lookup_join(df, self.marks(df, load_col), [load_col])
            .filter(self._passes)
            .drop("mark")
        )

    def audit(self, df: DataFrame, load_col: str) -> DataFrame:
        """Count each load's incoming rows, loaded rows, and dropped rows by reason."""
        return aggregate(
            lookup_join(df, self.marks(df, load_col), [load_col]),
            [quoted(load_col), "mark"],
            "count(*) AS offered",
            f"count_if({self._passes}) AS loaded",
            f"count_if({self.time} < mark) AS late",
            f"count_if({self.time} = mark) AS tied",
            f"count_if({self.time} IS NULL AND mark IS NOT NULL) AS undated",
        )

    @property
    def _passes(self) -> Sql:
        return f"mark IS NULL OR {self.time} > mark"
