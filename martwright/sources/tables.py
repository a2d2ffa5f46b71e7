"""Parquet-backed tables that are updated one numbered batch at a time.

Spark can't overwrite a folder that it is reading, and Parquet has no MERGE, so table storage is
append-only::

    <table>/increments/batch_id=N   the rows that batch N added or changed
    <table>/images/batch_id=N       a full snapshot as of batch N

Readers see the latest snapshot and the increments after it. A batch is written to a hidden folder
and then renamed, so commits are atomic, and a batch that is already committed is skipped.
That makes every job safe to stop, restart and replay. Nothing is ever deleted. Like Spark's own
streaming checkpoints, this requires one writer per table and a file system with atomic renames.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from copy import copy
from datetime import datetime, timedelta
from functools import cached_property
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from martwright.functions.sql import Sql, column_list, quoted
from martwright.functions.times import EPOCH
from martwright.operators.changes import CHANGE_COLUMNS, restore_before
from martwright.operators.constraints import enforce_schema
from martwright.operators.frames import select_columns, union_all
from martwright.operators.joins import lookup_join, prefilter_by_broadcast
from martwright.sources.buckets import can_bucket, read_bucketed, write_bucketed
from martwright.sources.folders import Folder, escape_glob

COMPACT_AFTER_BATCHES = 16
ONE_TASK_BYTES = 8 * 2**20
SMALL_CHANGES_THRESHOLD_BYTES = 2**20
LARGE_TABLE_BYTES = 32 * 2**20
BUCKET_BYTES = 128 * 2**20
BATCH_PREFIX = "batch_id="

_BATCH_METADATA_FILE = "_batch.json"

# Listing and opening a batch takes about as long as reading this many bytes.
_BATCH_COST_BYTES = 4 * 2**20


def batch_at(clock: datetime) -> int:
    """Return the batch ID for a run at ``clock``: its microseconds since the Unix epoch."""
    return (clock - EPOCH) // timedelta(microseconds=1)


def batch_id_to_load_time(batch_id: int) -> datetime:
    """Convert a batch ID to its load time. This is the inverse of `batch_at`."""
    return EPOCH + timedelta(microseconds=batch_id)


def _with_batch_id_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField("batch_id", LongType())])


class BatchFolders:
    """Parquet data partitioned by ``batch_id``. The listing is cached and updated by `add`."""

    def __init__(self, root: Folder):
        self.root = root
        self._descriptions: dict[int, dict] = {}

    @cached_property
    def batches(self) -> list[int]:
        """The committed batch IDs, in ascending order."""
        names = [name for name in self.root.names() if name.startswith(BATCH_PREFIX)]
        return sorted(int(name.removeprefix(BATCH_PREFIX)) for name in names)

    def up_to(self, max_batch_id: int) -> BatchFolders:
        """Return a view that excludes the batches after ``max_batch_id``."""
        view = copy(self)
        view.batches = [
            batch_id for batch_id in self.batches if batch_id <= max_batch_id
        ]
        return view

    def folder(self, batch_id: int) -> Folder:
        """Return the partition folder of a batch."""
        return self.root / f"{BATCH_PREFIX}{batch_id}"

    def description(self, batch_id: int) -> dict:
        """Return a batch's commit metadata: its schema, note, size in bytes and bucket count."""
        if batch_id not in self._descriptions:
            metadata = json.loads(self.folder(batch_id).read_text(_BATCH_METADATA_FILE))
            self._descriptions[batch_id] = {"bytes": 0, "buckets": 0} | metadata
        return self._descriptions[batch_id]

    def add(self, batch_id: int, source_folder: Folder) -> None:
        """Move a fully written folder into place as the latest batch."""
        batch_ids = self.batches
        source_folder.move_to(self.folder(batch_id))
        batch_ids.append(batch_id)

    def scan(self, batch_ids: Sequence[int], schema: StructType) -> DataFrame:
        """Read the rows of the given batches, with their ``batch_id``."""
        reader = self.root.spark.read.option("basePath", self.root.path)
        paths = [escape_glob(self.folder(batch_id).path) for batch_id in batch_ids]
        return reader.schema(_with_batch_id_field(schema)).parquet(*paths)


class Table:
    """An unkeyed table that each batch either appends to or replaces.

    An instance sees the batches that existed when it was first used, plus those it commits itself.

    Args:
        partition_by: Columns to partition each batch by. They must come last in the schema.
    """

    def __init__(self, folder: Folder, partition_by: Sequence[str] = ()):
        self.spark = folder.spark
        self.folder = folder
        self._partition_by = list(partition_by)
        self.increments = BatchFolders(folder / "increments")
        self.images = BatchFolders(folder / "images")

    def batches(self) -> list[int]:
        """Return the committed batch IDs, in ascending order."""
        return sorted({*self.increments.batches, *self.images.batches})

    def last_batch(self) -> int | None:
        """Return the latest batch ID, or None if the table doesn't exist yet."""
        return max(
            self.increments.batches[-1:] + self.images.batches[-1:], default=None
        )

    def exists(self) -> bool:
        """Return whether the table has a committed batch, even an empty one."""
        return self.last_batch() is not None

    def needs(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` is newer than every committed batch."""
        return not self.exists() or self.last_batch() < batch_id

    def as_of(self, batch_id: int) -> Self:
        """Return a view of the table as of ``batch_id``, for time travel reads."""
        view = copy(self)
        view.increments, view.images = self.increments.up_to(
            batch_id
        ), self.images.up_to(batch_id)
        return view

    def append(self, batch_id: int, rows: DataFrame, note: Any = None) -> None:
        """Append ``rows``, unless the batch is already committed.

        Args:
            note: A small JSON value to commit together with the rows.

        Raises:
            SchemaDriftError: If the columns or types don't match the table's. Nothing is written.
        """
        if self.needs(batch_id):
            self._commit(self.increments, batch_id, self._matched(rows), note)

    def append_folder(
        self, batch_id: int, source_folder: Folder, schema: StructType
    ) -> None:
        """Append a folder of Parquet files that Spark has written with the table's schema."""
        if self.needs(batch_id):
            self._publish(self.increments, batch_id, source_folder, schema)

    def replace(self, batch_id: int, rows: DataFrame, note: Any = None) -> None:
        """Create or replace the table, unless the batch is already committed."""
        if self.needs(batch_id):
            self._commit(self.images, batch_id, rows, note)

    def refill(self, batch_id: int, rows: DataFrame, note: Any = None) -> None:
        """Like `replace`, but enforce the table's existing schema."""
        self.replace(batch_id, self._matched(rows), note)

    def compact(self) -> None:
        """Rewrite the table as one snapshot, so that reads no longer open earlier batches."""
        _, increment_ids = self._live_batches()
        if increment_ids:
            self._commit(
                self.images, increment_ids[-1], self._content().hint("rebalance")
            )

    def compact_if_scattered(self) -> None:
        """Run `compact` once opening the batches costs more than reading their data."""
        _, increment_ids = self._live_batches()
        if len(increment_ids) >= max(
            COMPACT_AFTER_BATCHES, self._live_bytes() / _BATCH_COST_BYTES
        ):
            self.compact()

    @cached_property
    def schema(self) -> StructType:
        """The table's schema, including column tags."""
        _, increment_ids = self._live_batches()
        metadata = (self.increments if increment_ids else self.images).description(
            self.last_batch()
        )
        return StructType.fromJson(metadata["schema"])

    def read(self) -> DataFrame:
        """Read the table. Batches committed later don't affect the returned DataFrame."""
        return self.log().drop("batch_id")

    def read_if_exists(self) -> DataFrame | None:
        """Read the table, or return None if it doesn't exist yet."""
        return self.read() if self.exists() else None

    def log(self) -> DataFrame:
        """Read the latest snapshot and the increments after it, with their ``batch_id``."""
        return self._scan(*self._live_batches())

    def increment(self, batch_id: int) -> DataFrame:
        """Return the rows that one batch added or changed."""
        return self._scan([], [batch_id]).drop("batch_id")

    def note(self, batch_id: int) -> Any:
        """Return the note that was committed with a batch."""
        store = self.increments if batch_id in self.increments.batches else self.images
        return store.description(batch_id)["note"]

    def _matched(self, rows: DataFrame) -> DataFrame:
        return enforce_schema(rows, self.schema) if self.exists() else rows

    def _content(self) -> DataFrame:
        """Return the rows to store in a snapshot of the table."""
        return self.read()

    def _commit(
        self, target: BatchFolders, batch_id: int, rows: DataFrame, note: Any = None
    ) -> None:
        temp_folder = self.folder / f"_attempt-{uuid.uuid4().hex}"
        num_buckets = self._write(
            rows, temp_folder, batch_id, whole=target is self.images
        )
        self._publish(
            target, batch_id, temp_folder, rows.schema, note=note, buckets=num_buckets
        )

    def _write(
        self, rows: DataFrame, folder: Folder, batch_id: int, whole: bool
    ) -> int:
        """Write a snapshot or an increment, and return its bucket count (0 if unbucketed)."""
        rows.write.parquet(folder.path, partitionBy=self._partition_by or None)
        return 0

    def _publish(
        self,
        target: BatchFolders,
        batch_id: int,
        source_folder: Folder,
        schema: StructType,
        **extra_metadata: Any,
    ) -> None:
        metadata = {
            "schema": schema.jsonValue(),
            "bytes": source_folder.size(),
            "note": None,
        } | extra_metadata
        source_folder.write_text(_BATCH_METADATA_FILE, json.dumps(metadata))
        target.add(batch_id, source_folder)
        self.schema = schema

    def _live_batches(self) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the increments after it."""
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.folder.path}")
        snapshot_ids = self.images.batches[-1:]
        return snapshot_ids, [
            batch_id
            for batch_id in self.increments.batches
            if not snapshot_ids or batch_id > snapshot_ids[0]
        ]

    def _live_bytes(self) -> int:
        return self._bytes(*self._live_batches())

    def _bytes(self, snapshot_ids: Sequence[int], increment_ids: Sequence[int]) -> int:
        sources = (self.images, snapshot_ids), (self.increments, increment_ids)
        return sum(
            store.description(batch_id)["bytes"]
            for store, batch_ids in sources
            for batch_id in batch_ids
        )

    def _scan(
        self, snapshot_ids: Sequence[int], increment_ids: Sequence[int]
    ) -> DataFrame:
        """Read the batches, coalescing small inputs to one partition to avoid later shuffles."""
        sources = (self.images, snapshot_ids), (self.increments, increment_ids)
        rows = union_all(
            store.scan(batch_ids, self.schema)
            for store, batch_ids in sources
            if batch_ids
        )
        return (
            rows.coalesce(1)
            if 0 < self._bytes(snapshot_ids, increment_ids) < ONE_TASK_BYTES
            else rows
        )


class KeyedTable(Table):
    """A table with upsert semantics: a row replaces the earlier row with the same key.

    A merge writes only the changed rows, and readers select the latest row per key. A history
    table also specifies the column that distinguishes one ``version`` of a key from the next.

    Once an unpartitioned table is large enough to fill one bucket per shuffle partition, it is
    bucketed by key. A merge then shuffles only the incoming rows, regardless of their size. Each
    compaction adjusts the bucket count to the table size.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        version: str | None = None,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(folder, partition_by)
        self.keys = list(keys)
        self._version = [version] if version else []

    def merge(self, batch_id: int, changes: DataFrame, note: Any = None) -> None:
        """Upsert ``changes``, which must be deduplicated, unless the batch is already committed."""
        self.append(batch_id, changes, note)
        needs_bucketing = self._fitting_buckets() and not self._buckets()
        if needs_bucketing or len(self._live_batches()[1]) >= COMPACT_AFTER_BATCHES:
            self.compact()

    def read(self) -> DataFrame:
        """Read the table. The oldest batch, usually by far the largest, is only anti-joined."""
        snapshot_ids, increment_ids = self._live_batches()
        base_ids, change_ids = (
            ([], increment_ids)
            if snapshot_ids
            else (increment_ids[:1], increment_ids[1:])
        )
        base = self._scan(snapshot_ids, base_ids).drop("batch_id")
        if not change_ids:
            return base
        # A key never changes partition. Joining on partition columns too allows pruning every batch.
        join_keys = [*self.keys, *self._version, *self._partition_by]
        changes = self._scan([], change_ids)
        if self._bytes([], change_ids) <= SMALL_CHANGES_THRESHOLD_BYTES:
            unchanged = base.join(changes, join_keys, "left_anti")
        else:
            # The planner estimates size from compressed files and would broadcast millions of keys.
            # Unlike an anti join, an outer join is not pushed below a small table's coalesce(1).
            changed_keys = select_columns(changes, join_keys, "true AS _changed").hint(
                "merge"
            )
            unchanged = base.join(changed_keys, join_keys, "left").filter(
                "_changed IS NULL"
            )
        return select_columns(unchanged, base.columns).unionByName(
            self._newest(changes, join_keys)
        )

    def current(
        self,
        wanted: DataFrame | None = None,
        among: Sql | None = None,
        selective: bool = False,
    ) -> DataFrame | None:
        """Return the latest row per key, ready to join on the key, or None before the first batch.

        Args:
            wanted: Values of columns that never change for a key. Non-matching rows may be omitted:
                a small set is broadcast, so that a small merge avoids sorting a large table.
            among: A predicate that each key's latest row satisfies, used to filter the scan.
            selective: Whether ``wanted`` excludes most rows. If it is too large to broadcast, it is
                then applied in a shuffle join, so that only matching rows' versions are compared.
        """
        if not self.exists():
            return None
        log = self.log().filter(among) if among else self.log()
        if wanted is not None and self.is_large():
            prefiltered = prefilter_by_broadcast(log, wanted)
            log = (
                self._matching(log, wanted)
                if selective and prefiltered is log
                else prefiltered
            )
        snapshot_ids, increment_ids = self._live_batches()
        if len(snapshot_ids + increment_ids) == 1 and not self._version:
            return log.drop("batch_id")
        return self._newest(log, self.keys)

    def is_large(self) -> bool:
        """Return whether a read scans enough bytes to justify extra steps that avoid a shuffle."""
        return self.exists() and self._live_bytes() >= LARGE_TABLE_BYTES

    def _matching(self, log: DataFrame, wanted: DataFrame) -> DataFrame:
        """Semi-join to ``wanted``. Later steps reuse a key shuffle; other columns may be skewed."""
        values = wanted.distinct().hint("merge")
        if wanted.columns == self.keys:
            return log.join(values, self.keys, "left_semi")
        return lookup_join(log, values, wanted.columns, "left_semi")

    def _buckets(self) -> int:
        """Return the bucket count of the latest snapshot, which later increments share."""
        return sum(
            self.images.description(batch_id)["buckets"]
            for batch_id in self.images.batches[-1:]
        )

    def _fitting_buckets(self) -> int:
        if self._partition_by or not self.is_large() or not can_bucket(self.folder):
            return 0
        # With fewer buckets than shuffle partitions, a join would shuffle the table, not the load.
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        # Avoid small files: each batch writes one file per bucket, and each read opens them all.
        if self._live_bytes() < shuffle_partitions * LARGE_TABLE_BYTES:
            return 0
        return max(math.ceil(self._live_bytes() / BUCKET_BYTES), shuffle_partitions)

    def _write(
        self, rows: DataFrame, folder: Folder, batch_id: int, whole: bool
    ) -> int:
        num_buckets = self._fitting_buckets() if whole else self._buckets()
        if not num_buckets:
            return super()._write(rows, folder, batch_id, whole)
        write_bucketed(
            rows.selectExpr("*", f"{batch_id}L AS batch_id"),
            folder,
            self.keys,
            num_buckets,
        )
        return num_buckets

    def _scan(
        self, snapshot_ids: Sequence[int], increment_ids: Sequence[int]
    ) -> DataFrame:
        num_buckets = self._buckets() if snapshot_ids else 0
        if not num_buckets:
            return super()._scan(snapshot_ids, increment_ids)
        folders = [
            *map(self.images.folder, snapshot_ids),
            *map(self.increments.folder, increment_ids),
        ]
        relative_paths = [
            folder.path.removeprefix(f"{self.folder.path}/") for folder in folders
        ]
        return read_bucketed(
            self.folder,
            relative_paths,
            _with_batch_id_field(self.schema),
            self.keys,
            num_buckets,
        )

    def _newest(self, log: DataFrame, keys: Sequence[str]) -> DataFrame:
        # A key has at most one row per batch and version, so windows stay small. Filtering on a rank
        # would make Spark also sort all rows before the shuffle, while dropping almost none.
        latest_first = ", ".join(
            f"{quoted(name)} DESC" for name in ("batch_id", *self._version)
        )
        stale_flag = f"lag(true) OVER (PARTITION BY {column_list(keys)} ORDER BY {latest_first}) AS _stale"
        return (
            log.selectExpr("*", stale_flag)
            .filter("_stale IS NULL")
            .drop("_stale", "batch_id")
        )


class ChangeTable(KeyedTable):
    """A keyed table stored as a log of each batch's net changes, so any past state can be restored.

    Args:
        stamps: Audit columns that describe a change rather than the row. Only `changes` shows them.
    """

    def __init__(self, folder: Folder, keys: Sequence[str], stamps: Sequence[str] = ()):
        # INSERT sorts after DELETE, so an update's post-image is the latest version in its batch.
        super().__init__(folder, keys, version="change_action")
        self._stamps = stamps

    def read(self) -> DataFrame:
        """Read the table's current rows, without change metadata."""
        return self._content().drop(*CHANGE_COLUMNS, *self._stamps)

    def changes(self) -> DataFrame:
        """Return the full change log, with each change's ``batch_id``."""
        return self._scan([], self.increments.batches)

    def before(self, batch_id: int) -> DataFrame:
        """Return the table's rows as they were before ``batch_id``."""
        previous = self.as_of(batch_id - 1)
        log = (previous if previous.exists() else self).log()
        return restore_before(log.drop(*self._stamps), self.keys, batch_id)

    def _content(self) -> DataFrame:
        return self._newest(self.log(), self.keys).filter("change_action = 'INSERT'")
