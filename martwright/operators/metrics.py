"""Reporting helpers: revenue KPIs, period-over-period comparisons and rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number

from martwright.functions.numbers import safe_ratio
from martwright.functions.sql import Sql, quoted
from martwright.operators.frames import aggregate

REVENUE_KPIS = (
    "total_revenue",
    "total_orders",
    "avg_revenue_per_order",
    "avg_revenue_per_item",
    "max_order_value",
)


def compute_revenue_kpis(order_lines_df: DataFrame, grain: Sequence[Sql]) -> DataFrame:
    """Compute `REVENUE_KPIS` per ``grain`` from order lines with ``order_id`` and ``subtotal``.

    ``avg_revenue_per_item`` divides by line count rather than quantity, and ``max_order_value`` is
    the largest line subtotal. Spark counts distinct orders by first grouping on grain and order,
    so even a low-cardinality grain is distributed across all tasks.
    """
    revenue = "sum(subtotal)"
    order_count = "count(DISTINCT order_id)"
    return aggregate(
        order_lines_df,
        grain,
        f"{revenue} AS total_revenue",
        f"{order_count} AS total_orders",
        f"cast({safe_ratio(revenue, order_count)} AS decimal(24, 2)) AS avg_revenue_per_order",
        f"cast({safe_ratio(revenue, 'count(*)')} AS decimal(24, 2)) AS avg_revenue_per_item",
        "max(subtotal) AS max_order_value",
    )


def add_period_deltas(
    summary_df: DataFrame, period_col: str, measures: Sequence[str]
) -> DataFrame:
    """Add ``<measure>_delta``: the change from ``period_col - 1``, or null if it is missing.

    ``summary_df`` has one row per integer period, so a single-partition window is acceptable.
    """
    previous_window = (
        f"(ORDER BY {quoted(period_col)} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    )
    deltas = [
        f"{quoted(name)} - first({quoted(name)}) OVER {previous_window} AS {quoted(name + '_delta')}"
        for name in measures
    ]
    return summary_df.selectExpr("*", *deltas)


def top_k(df: DataFrame, k: int, *order_by: Column) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1 in ``place``. End ``order_by`` with a tiebreaker.

    Each task keeps only its local top ``k`` rows, which avoids a full sort.
    """
    rank = row_number().over(Window.orderBy(*order_by)).alias("place")
    return df.orderBy(*order_by).limit(k).select(rank, "*")
