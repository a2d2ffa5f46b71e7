"""Refined layer: the typed hub table, quarantine table and SCD2 dimension for each feed."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.governance import mask_columns, tag_columns
from martwright.operators.history import compute_current_versions, compute_scd2_changes
from martwright.operators.keys import assign_sequence_keys
from martwright.operators.merge import (
    get_latest_per_key,
    upsert_all_loads,
    compute_upsert_changes,
)
from martwright.plans.food.feeds import Dimension, Feed
from martwright.session import run_pipelined, run_concurrently
from martwright.sources.archive import Archive
from martwright.sources.folders import Folder
from martwright.sources.replay import replay_into
from martwright.sources.tables import KeyedTable, Table
from martwright.streaming.readers import stream_table
from martwright.streaming.sinks import split_by_load

# A batch ID and the rows landed in that batch.
Load = tuple[int, DataFrame]


class FeedTables:
    """The landing, quarantine, hub and optional dimension tables for one feed.

    In addition to the feed's columns, each hub row has a sequence key, the lineage of its latest
    source record, ``inserted_at``, ``refined_at`` and ``update_count`` (the number of overwrites).
    """

    def __init__(self, root: Folder, feed: Feed, dimension: Dimension | None = None):
        self.feed = feed
        self.dimension = dimension
        self.landing = Table(root / "landing" / feed.name)
        self.rejected = Table(root / "rejected" / feed.name)
        self.hub = KeyedTable(root / "refined" / feed.name, feed.keys)
        self.history = dimension and KeyedTable(
            root / "analytics" / dimension.name, [dimension.key], version="eff_start_ts"
        )
        self._checkpoint = root / "checkpoints" / feed.name

    def replay(self, archive: Archive) -> Iterator[int]:
        """Replay archived loads into the landing table, yielding each batch ID once written."""
        return replay_into(self.landing, self.feed.landed(archive), "ingested_at")

    def backfill(self, archive: Archive) -> None:
        """Write all archived loads to the landing table, one batch per load."""
        for _ in self.replay(archive):
            pass

    def refine(self, end_batch_id: int | None = None) -> None:
        """Process new landing batches into the quarantine, hub and dimension tables, oldest first.

        Args:
            end_batch_id: The last batch to process. Treated as empty if the feed has no data in it.
        """
        if self._checkpoint.exists():
            raise ValueError(f"the {self.feed.name} hub is kept by a stream")
        end_batch_id = (
            self.landing.last_batch() if end_batch_id is None else end_batch_id
        )
        landed_batch_ids = self.landing.as_of(end_batch_id).batches()

        def read_batch(batch_id: int) -> DataFrame:
            is_landed = batch_id in landed_batch_ids
            return (
                self.landing.increment(batch_id)
                if is_landed
                else self.landing.read().limit(0)
            )

        sink_tables = (self.rejected, self.history or self.hub)
        self._take(
            (batch_id, read_batch(batch_id))
            for batch_id in sorted({*landed_batch_ids, end_batch_id})
            if any(table.needs(batch_id) for table in sink_tables)
        )

    def follow(self, every: str | None = None) -> StreamingQuery:
        """Process the landing table as a stream instead of calling `refine`; see `run_stream`."""
        if self.hub.exists() and not self._checkpoint.exists():
            raise ValueError(f"the {self.feed.name} hub was not built by this stream")

        def process_batch(batch_id: int, batch_df: DataFrame) -> None:
            self._take(split_by_load(batch_id, batch_df, "ingested_at"))

        return stream_table(
            self.landing, self.landing.schema, process_batch, self._checkpoint, every
        )

    def masked_hub(self) -> DataFrame:
        """Read the hub (one row per key) with the dimension's column masks applied."""
        return mask_columns(
            self.hub.read(), self.dimension.masks if self.dimension else {}
        )

    def masked_history(self) -> DataFrame:
        """Read the masked dimension. Stored values stay unmasked for change detection."""
        return mask_columns(self.history.read(), self.dimension.masks)

    def _take(self, loads: Iterable[Load]) -> None:
        run_pipelined(self.hub.spark, loads, self._merge, self._update_history)

    def _merge(self, load: Load) -> None:
        batch_id, batch_df = load
        with self.feed.screened(batch_df) as (valid_df, rejected_df):

            def upsert_hub() -> None:
                if self.hub.needs(batch_id):
                    self.hub.merge(batch_id, self._hub_changes(valid_df))

            write_rejected = partial(
                self.rejected.append, batch_id, rejected_df.hint("rebalance")
            )
            run_concurrently(self.hub.spark, [upsert_hub, write_rejected])

    def _update_history(self, load: Load) -> None:
        batch_id, _ = load
        if self.history and self.history.needs(batch_id):
            self.history.merge(
                batch_id, self._history_changes(self.hub.increment(batch_id))
            )

    def _hub_changes(self, valid_df: DataFrame) -> DataFrame:
        feed = self.feed
        source_df = valid_df.selectExpr(
            "* EXCEPT (ingested_at)",
            "ingested_at AS inserted_at",
            "ingested_at AS refined_at",
        )
        target_df = self.hub.current(
            wanted=source_df.selectExpr(*feed.keys), selective=True
        )
        changes_df = compute_upsert_changes(
            target_df,
            source_df,
            feed.keys,
            order_by=["row_no"],
            fixed=[*feed.fixed, "inserted_at"],
            compare=feed.compare,
        )
        if target_df is None:
            changes_df = changes_df.selectExpr("*", "0L AS update_count")
        else:
            update_count_expr = "coalesce(update_count + 1, 0) AS update_count"
            changes_df = changes_df.selectExpr(
                "* EXCEPT (update_count)", update_count_expr
            )
        keyed_df = assign_sequence_keys(
            changes_df, feed.keys, feed.sequence_key, len(self.hub.batches())
        )
        return tag_columns(keyed_df, feed.tags)

    def _history_changes(self, hub_changes_df: DataFrame) -> DataFrame:
        dimension = self.dimension
        updates_df = dimension.images(hub_changes_df, "refined_at")
        current_df = self.history.current(
            updates_df.selectExpr(dimension.key), among="is_current_row"
        )
        versions_df = dimension.keyed(
            compute_scd2_changes(current_df, updates_df, [dimension.key])
        )
        return tag_columns(versions_df, self.feed.tags)


def _read_archived_records(
    archive: Archive, feed: Feed, columns: Sequence[str]
) -> DataFrame:
    valid_df = feed.accepted(feed.landed(archive))
    return valid_df.selectExpr(*feed.keys, *columns, "ingested_at", "row_no")


def final_hub_rows(archive: Archive, feed: Feed, *columns: str) -> DataFrame:
    """Compute a hub's keys and ``columns`` after all archived loads, without writing a table."""
    records_df = _read_archived_records(archive, feed, columns)
    immutable_columns = [name for name in columns if name in feed.fixed]
    return upsert_all_loads(
        records_df, feed.keys, "ingested_at", "row_no", immutable_columns
    )


def final_attributes(archive: Archive, dimension: Dimension) -> DataFrame:
    """Return the latest attributes for each key, with a null hash key.

    Cheaper than `final_versions` because it skips change detection, so unused attributes are never
    read. An attribute may be null where the current version has the null sentinel, or vice versa.
    """
    hub_df = final_hub_rows(archive, dimension.feed, *dimension.attributes)
    return hub_df.selectExpr(
        f"bigint(NULL) AS {dimension.hash_key}", *dimension.columns
    )


def final_versions(archive: Archive, dimension: Dimension) -> DataFrame:
    """Compute a dimension's current versions after all archived loads, without writing a table."""
    feed = dimension.feed
    records_df = _read_archived_records(archive, feed, dimension.attributes)
    deduplicated_df = get_latest_per_key(
        records_df, [*feed.keys, "ingested_at"], ["row_no"]
    )
    updates_df = dimension.images(deduplicated_df, "ingested_at")
    return dimension.keyed(compute_current_versions(updates_df, [dimension.key]))
