"""Sales jobs, each run on new scratch tables from the change log in a source directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.frames import with_scalar_subquery
from martwright.plans.results import count_table_rows
from martwright.plans.sales.warehouse import (
    LAYOUT,
    CleanSales,
    RawSales,
    SalesWarehouse,
    changes_since,
)
from martwright.sources.archive import Archive
from martwright.sources.folders import Folder
from martwright.sources.replay import FileReplay, replay_into
from martwright.sources.tables import Table

SOURCE_TABLE = "daily_sales_changes"


def streamed_sales(spark: SparkSession, source_dir: str) -> CleanSales:
    """Build a clean table by streaming the full change log, restarting after each load."""
    root = Folder.scratch(spark, "sales")
    raw_log = Table(root / "raw")
    clean_sales = CleanSales(root / "clean")
    for _ in replay_into(raw_log, Archive(spark, source_dir).table(SOURCE_TABLE)):
        clean_sales.follow(raw_log, every=None)
    return clean_sales


def stream_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the clean sales table, maintained by a CDC stream that restarts between loads."""
    return streamed_sales(spark, source_dir).read()


def change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each load's net changes to the streamed clean table, for tracing bad data to a load."""
    changes_df = streamed_sales(spark, source_dir).changes()
    return changes_df.selectExpr(
        "loaded_at", "* EXCEPT (statement_no, kind, loaded_at)"
    )


def restore_before(
    spark: SparkSession, source_dir: str, restore_point: datetime | int | None = None
) -> DataFrame:
    """Restore an earlier copy of the streamed clean table and compare it with the live table.

    Args:
        restore_point: The load time or statement number to restore to just before. Defaults to
            the last statement.
    """
    clean_sales = streamed_sales(spark, source_dir)
    restored_table = Table(Folder.scratch(spark, "restored"))
    clean_sales.restore(
        len(clean_sales.table.batches()) if restore_point is None else restore_point,
        restored_table,
    )
    return changes_since(restored_table.read(), clean_sales.read())
