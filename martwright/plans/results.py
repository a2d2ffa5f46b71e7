"""Shared helpers for returning warehouse query results."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.sql import literal
from martwright.operators.frames import union_all
from martwright.sources.folders import Folder
from martwright.sources.tables import Table


class Warehouse(Protocol):
    """Interface for a warehouse that lists its tables and views by layer and name."""

    spark: SparkSession

    def layers(self) -> Mapping[str, Mapping[str, Table | DataFrame]]: ...


def materialize_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the session's scratch space and read it back."""
    table = Table(Folder.scratch(df.sparkSession, name))
    table.replace(0, df)
    return table.read()


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Return the ``layer``, ``table_name`` and ``row_count`` of each warehouse table or view."""
    tables = [
        (layer, name, table.read() if isinstance(table, Table) else table)
        for layer, tables_by_name in warehouse.layers().items()
        for name, table in tables_by_name.items()
    ]
    # Aggregate before the union. Otherwise all tables would share one stage, and each of its
    # tasks would report metrics for every table.
    return union_all(
        df.selectExpr(
            f"{literal(layer)} AS layer",
            f"{literal(name)} AS table_name",
            "count(*) AS row_count",
        )
        for layer, name, df in tables
    )
