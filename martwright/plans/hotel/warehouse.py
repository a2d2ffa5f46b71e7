"""End-to-end hotel warehouse pipeline, from staged CSV exports to the gold tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.frames import union_all
from martwright.plans.hotel import bookings, reports
from martwright.session import run_concurrently
from martwright.sources.folders import Folder
from martwright.sources.landing import land_lines, find_new_files
from martwright.sources.stage import Stage
from martwright.sources.tables import Table
from martwright.streaming.readers import stream_csv_files

Model = Callable[[DataFrame], DataFrame]

PREVIEW_ROWS = 30

_TABLES_BY_LAYER = {
    "bronze": ("raw_bookings", "malformed_lines", "audit_findings"),
    "silver": ("bookings", "rejected_bookings"),
    "gold": ("booking_clean", "daily_bookings", "city_sales"),
}


class HotelWarehouse:
    """The bronze, silver and gold tables stored under one root folder."""

    def __init__(self, root: Folder):
        self.spark = root.spark
        self.tables = {
            name: Table(root / layer / name)
            for layer, names in _TABLES_BY_LAYER.items()
            for name in names
        }

    def land(self, stage: Stage, load_time: datetime) -> None:
        """Ingest new staged exports into bronze and quarantine malformed lines."""
        bronze = self.tables["raw_bookings"]
        malformed = self.tables["malformed_lines"]
        files = find_new_files(stage, {bookings.FEED: bronze})[bookings.FEED]
        land_lines(bronze, malformed, files, bookings.LAYOUT, load_time)

    def refine(self) -> None:
        """Audit and cleanse new bronze batches, then update the gold tables."""
        derive_from_bronze = partial(self._derive, "raw_bookings")
        run_concurrently(
            self.spark,
            [
                partial(derive_from_bronze, "audit_findings", bookings.audit),
                partial(
                    derive_from_bronze,
                    "rejected_bookings",
                    bookings.unreadable_bookings,
                ),
                partial(derive_from_bronze, "bookings", bookings.cleanse),
            ],
        )
        run_concurrently(
            self.spark,
            [
                partial(
                    self._derive, "bookings", "booking_clean", lambda silver: silver
                ),
                partial(self._summarize, "daily_bookings", reports.daily_bookings),
                partial(self._summarize, "city_sales", reports.city_sales),
            ],
        )

    def layers(self) -> dict[str, dict[str, Table]]:
        """Return the warehouse tables by layer and name."""
        return {
            layer: {name: self.tables[name] for name in _TABLES_BY_LAYER[layer]}
            for layer in _TABLES_BY_LAYER
        }

    def preview(self, name: str, num_rows: int = PREVIEW_ROWS) -> DataFrame:
        """Return up to ``num_rows`` arbitrary rows from a table."""
        return self.tables[name].read().limit(num_rows)

    def _derive(self, source_name: str, target_name: str, transform: Model) -> None:
        source = self.tables[source_name]
        target = self.tables[target_name]
        for batch_id in filter(target.needs, source.batches()):
            target.append(batch_id, transform(source.increment(batch_id)))

    def _summarize(self, target_name: str, build_report: Model) -> None:
        silver = self.tables["bookings"]
        target = self.tables[target_name]
        if pending_batches := list(filter(target.needs, silver.batches())):
            increment = build_report(union_all(map(silver.increment, pending_batches)))
            target.replace(
                pending_batches[-1],
                reports.merge_totals(target.read_if_exists(), increment),
            )


def run_hotel_warehouse(
    spark: SparkSession, stage_folder: str, warehouse_folder: str, load_time: datetime
) -> HotelWarehouse:
    """Process new staged exports through to the gold tables, resuming any interrupted run."""
    warehouse = HotelWarehouse(Folder(spark, warehouse_folder))
    warehouse.land(Stage(Folder(spark, stage_folder)), load_time)
    warehouse.refine()
    return warehouse


def stream_daily_bookings(
    exports: Folder,
    gold: Table,
    trigger_interval: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Incrementally update a `daily_bookings` table as exports arrive in a folder; see `run_stream`.

    The table is the stream's only state, so there is no watermark and late data is never dropped.
    """

    def process_batch(batch_id: int, bronze: DataFrame) -> None:
        increment = reports.daily_bookings(bookings.cleanse(bronze))
        gold.replace(batch_id, reports.merge_totals(gold.read_if_exists(), increment))

    checkpoint = gold.folder / "checkpoint"
    return stream_csv_files(
        exports,
        bookings.LAYOUT,
        process_batch,
        checkpoint,
        trigger_interval,
        strict=False,
        max_files=max_files,
    )
