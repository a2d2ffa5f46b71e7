"""Source tables: Parquet archives of all records received from the feeds.

``loaded_at`` is a row's arrival time, and rows with the same value form a *load*. Within a load,
``row_no`` gives the arrival order. Small feeds share a table and are identified by ``feed``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.sql import literal
from martwright.functions.times import EPOCH
from martwright.operators.frames import union_all
from martwright.sources.tables import Table, batch_id_to_load_time


@dataclass(frozen=True)
class Source:
    """A source table, or a single feed within a shared table."""

    table: str
    feed: str | None = None


class Archive:
    """The source tables under a folder, each stored as ``<table>.parquet``.

    Args:
        locations: Path overrides for tables stored elsewhere or under a different name.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        locations: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._folder = folder
        self._locations = dict(locations or {})
        self._opened: dict[str, DataFrame] = {}
        self._opening: dict[str, Lock] = {}

    def table(self, name: str) -> DataFrame:
        """Read a full table. The file listing is cached, so all readers see the same rows."""
        with self._opening.setdefault(name, Lock()):
            if name not in self._opened:
                path = self._locations.get(name, f"{self._folder}/{name}.parquet")
                self._opened[name] = self.spark.read.parquet(path)
        return self._opened[name]

    def read(self, source: Source) -> DataFrame:
        """Read a source's table, filtered to its feed if it has one."""
        df = self.table(source.table)
        return df.filter(f"feed = {literal(source.feed)}") if source.feed else df


def sort_load_times(load_times: Iterable[datetime]) -> list[datetime]:
    """Sort load times ascending, defaulting to one empty load so that tables are still created."""
    return sorted(load_times) or [EPOCH]


def get_load_times(*dfs: DataFrame) -> list[datetime]:
    """Return the distinct load times across all DataFrames, in order; see `sort_load_times`."""
    load_times_df = union_all(df.selectExpr("loaded_at") for df in dfs).distinct()
    return sort_load_times(row.loaded_at for row in load_times_df.collect())


def filter_by_load_time(df: DataFrame, load_time: datetime) -> DataFrame:
    """Return the rows loaded at ``load_time``."""
    return df.filter(f"loaded_at = {literal(load_time)}")


def filter_loaded_as_of(df: DataFrame, load_time: datetime) -> DataFrame:
    """Return the rows loaded at or before ``load_time``."""
    return df.filter(f"loaded_at <= {literal(load_time)}")


def get_incremental_rows(table: Table, df: DataFrame, load_time: datetime) -> DataFrame:
    """Return the rows loaded after the last batch of ``table``, up to and including ``load_time``."""
    last_batch_id = table.last_batch()
    df = filter_loaded_as_of(df, load_time)
    return (
        df
        if last_batch_id is None
        else df.filter(f"loaded_at > {literal(batch_id_to_load_time(last_batch_id))}")
    )
