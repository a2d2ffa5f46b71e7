"""End-to-end rental warehouse pipeline, from the staging tables to the fact table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from martwright.operators.history import compute_snapshot_changes
from martwright.operators.quality import enforce_quality, build_quality_report
from martwright.plans.rental import models
from martwright.plans.rental.models import Entity, Snapshot
from martwright.session import run_pipelined, run_concurrently
from martwright.sources.archive import (
    Archive,
    filter_loaded_as_of,
    get_load_times,
    get_incremental_rows,
)
from martwright.sources.folders import Folder
from martwright.sources.tables import KeyedTable, Table, batch_at


class RentalWarehouse:
    """The bronze, silver and gold tables under one root folder, loaded from the staging tables."""

    def __init__(self, archive: Archive, root: Folder):
        self.spark = root.spark
        self.sources = archive
        self.bronze = {
            entity.name: Table(root / "bronze" / entity.name)
            for entity in models.ENTITIES
        }
        self.silver = {
            entity.name: KeyedTable(root / "silver" / entity.name, [entity.key])
            for entity in models.ENTITIES
        }
        self.snapshots = {
            snapshot.name: KeyedTable(
                root / "gold" / snapshot.name, [snapshot.key], version="opened_at"
            )
            for snapshot in models.SNAPSHOTS
        }
        self.wide = Table(root / "gold" / "rental_wide")
        self.fact = Table(root / "gold" / "rental_fact")

    def run(self, until: datetime = datetime.max) -> None:
        """Build all layers for each load up to ``until`` that is not yet in the fact table."""
        load_times = self._pending(self.fact, until)
        run_pipelined(self.spark, load_times, self._build_silver, self._build_gold)

    def run_snapshot(self, snapshot: Snapshot, until: datetime = datetime.max) -> None:
        """Like `run`, but build only one snapshot and its upstream tables."""

        def run_for_each_entity(
            step: Callable[[Entity, datetime], None], load_time: datetime
        ) -> None:
            run_concurrently(
                self.spark,
                [partial(step, entity, load_time) for entity in snapshot.path],
            )

        def merge_and_snapshot(load_time: datetime) -> None:
            run_for_each_entity(self.merge_silver, load_time)
            self.take_snapshot(snapshot, load_time)

        load_times = self._pending(self.snapshots[snapshot.name], until)
        run_pipelined(
            self.spark,
            load_times,
            partial(run_for_each_entity, self.load_bronze),
            merge_and_snapshot,
        )

    def load_bronze(self, entity: Entity, load_time: datetime) -> None:
        """Append newly staged records that are above the bronze table's high-water mark."""
        bronze_table = self.bronze[entity.name]
        incoming_df = get_incremental_rows(
            bronze_table, entity.staged(self.sources), load_time
        )
        new_df = models.CREATED_AT_HIGH_WATER_MARK.new_rows(
            bronze_table.read_if_exists(), incoming_df
        )
        bronze_table.append(batch_at(load_time), new_df)

    def merge_silver(self, entity: Entity, load_time: datetime) -> None:
        """Upsert the bronze records appended at ``load_time`` into silver.

        These records are newer than all earlier ones, so no comparison with silver is needed.
        """
        increment_df = self.bronze[entity.name].increment(batch_at(load_time))
        self.silver[entity.name].merge(batch_at(load_time), entity.silver(increment_df))

    def take_snapshot(self, snapshot: Snapshot, load_time: datetime) -> None:
        """Update the snapshot with the record versions in silver as of ``load_time``."""
        table = self.snapshots[snapshot.name]
        batch_id = batch_at(load_time)
        if snapshot.key == models.BOOKING.key:
            # Only bookings in this load can have a new version.
            silver_dfs = {
                models.BOOKING.name: self.silver[models.BOOKING.name].increment(
                    batch_id
                )
            }
        else:
            silver_dfs = {
                entity.name: self.silver[entity.name].as_of(batch_id).read()
                for entity in snapshot.path
            }
        source_df = snapshot.visible(silver_dfs)
        changes_df = compute_snapshot_changes(
            table.current(wanted=source_df.selectExpr(snapshot.key)),
            source_df,
            [snapshot.key],
            snapshot.source_time,
            load_time,
            open_end=models.OPEN_END_TIMESTAMP,
        )
        table.merge(batch_id, changes_df)

    def layers(self) -> dict[str, dict[str, Table]]:
        """Return the warehouse's tables by layer and name."""
        return {
            "bronze": self.bronze,
            "silver": {
                f"rental_silver_{name}s": table for name, table in self.silver.items()
            },
            "gold": {
                "rental_wide": self.wide,
                **self.snapshots,
                "rental_fact": self.fact,
            },
        }

    def _pending(self, table: Table, until: datetime) -> list[datetime]:
        incoming_dfs = [
            get_incremental_rows(table, df, until)
            for df in models.get_source_tables(self.sources)
        ]
        return [
            load_time
            for load_time in get_load_times(*incoming_dfs)
            if table.needs(batch_at(load_time))
        ]

    def _build_silver(self, load_time: datetime) -> None:
        def load_entity(entity: Entity) -> None:
            self.load_bronze(entity, load_time)
            self.merge_silver(entity, load_time)

        load_jobs = [partial(load_entity, entity) for entity in models.ENTITIES]
        run_concurrently(
            self.spark, [*load_jobs, partial(self._test_sources, load_time)]
        )

    def _build_gold(self, load_time: datetime) -> None:
        silver_dfs = {
            name: table.as_of(batch_at(load_time)).read()
            for name, table in self.silver.items()
        }
        wide_table_job = partial(
            self.wide.replace, batch_at(load_time), models.wide(silver_dfs)
        )
        snapshot_jobs = [
            partial(self.take_snapshot, snapshot, load_time)
            for snapshot in models.SNAPSHOTS
        ]
        run_concurrently(self.spark, [wide_table_job, *snapshot_jobs])
        self.fact.replace(batch_at(load_time), models.fact(self.wide.read()))

    def _test_sources(self, load_time: datetime) -> None:
        staged_df = filter_loaded_as_of(models.BOOKING.staged(self.sources), load_time)
        enforce_quality(
            build_quality_report([models.build_booking_amount_check(staged_df)])
        )


def run_rental_warehouse(
    archive: Archive, warehouse_folder: str, until: datetime = datetime.max
) -> RentalWarehouse:
    """Process each new load up to ``until`` through all layers. Rerun to resume if interrupted."""
    warehouse = RentalWarehouse(archive, Folder(archive.spark, warehouse_folder))
    warehouse.run(until)
    return warehouse
