"""The raw and clean sales tables, and the streaming queries that maintain them.

Both tables are stored as change logs. A single write both updates the table and records the
change, so a table and its log are always consistent.
"""

from __future__ import annotations

from bisect import bisect_left
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.parsing import read_date, read_whole
from martwright.functions.sql import Sql, first_matching_label, literal
from martwright.functions.times import utc_now
from martwright.operators.changes import (
    CHANGE_COLUMNS,
    mark_as_changes,
    compute_net_changes,
)
from martwright.operators.constraints import Field, enforce_schema, screened
from martwright.operators.frames import union_all
from martwright.operators.joins import lookup_join
from martwright.operators.merge import enforce_unique_keys
from martwright.session import create_local_dataframe, run_concurrently
from martwright.sources.archive import filter_by_load_time
from martwright.sources.csv_files import CsvLayout
from martwright.sources.folders import Folder
from martwright.sources.tables import (
    ChangeTable,
    Table,
    batch_at,
    batch_id_to_load_time,
)
from martwright.streaming.readers import stream_csv_files, stream_table
from martwright.streaming.sinks import BATCHES_PER_TRIGGER, get_micro_batch_load_times

LAYOUT = CsvLayout(["date_text", "sales_text"], null_tokens=("", "NULL", "null"))
CHANGE_SCHEMA = (
    "row_no bigint, loaded_at timestamp_ntz, change_action string, is_update boolean, "
    "date_text string, sales_text string"
)
FIELDS = (
    Field("date_text", "sale_date", read_date, required=True),
    Field("sales_text", "sale_amount", read_whole, strict=True),
)
SALE_SCHEMA = "sale_date date, sale_amount bigint"
SALE_KEY = ["sale_date"]
MERGE_INTERVAL = "1 minute"

_ARRIVAL_ORDER_COLUMNS = ["loaded_at", "row_no"]
_ROW_ID_COLUMNS = ["inserted_in", "row_no"]


class RawSales:
    """The raw sales table of string columns, ingested from incoming files and corrected manually.

    It has no primary key, so each row is identified by its insert batch and row number. Stop the
    ingestion stream before making corrections: tables do not support concurrent writers.
    """

    def __init__(self, folder: Folder):
        self.log = Table(folder)

    def ingest(
        self,
        landing_folder: Folder,
        every: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Append each CSV file that arrives in ``landing_folder`` exactly once; see `run_stream`.

        Rows are numbered by file timestamp, path and position, regardless of batch boundaries.
        """
        checkpoint = self.log.folder / "checkpoint"
        return stream_csv_files(
            landing_folder,
            LAYOUT,
            self._insert,
            checkpoint,
            every,
            strict=True,
            max_files=max_files,
        )

    def insert(self, df: DataFrame) -> None:
        """Add rows of ``date_text`` and ``sales_text``, logging an insert for each."""
        numbered_df = df.selectExpr(
            *LAYOUT.fields, "monotonically_increasing_id() AS line_no"
        )
        self._insert(self._correction_batch(), numbered_df)

    def delete(self, condition: Sql) -> None:
        """Remove the rows matching ``condition``, logging a delete for each."""
        if self.log.exists():
            self._record(
                self._correction_batch(), self._live_rows().filter(condition), "DELETE"
            )

    def delete_matching(self, values_df: DataFrame) -> None:
        """Like `delete`, but for rows that match a row of ``values_df`` on all its columns."""
        if self.log.exists():
            matched_df = lookup_join(
                self._live_rows(), values_df.distinct(), values_df.columns, "left_semi"
            )
            self._record(self._correction_batch(), matched_df, "DELETE")

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        if not self.log.exists():
            return create_local_dataframe(self.log.spark, [], LAYOUT.schema)
        return self._live_rows().selectExpr(*LAYOUT.fields)

    def _insert(self, batch_id: int, df: DataFrame) -> None:
        row_id_exprs = f"{batch_id}L AS inserted_in", "line_no AS row_no"
        self._record(batch_id, df.selectExpr("*", *row_id_exprs), "INSERT")

    def _record(self, batch_id: int, df: DataFrame, action: str) -> None:
        changes_df = mark_as_changes(
            df.selectExpr(*_ROW_ID_COLUMNS, *LAYOUT.fields), action
        )
        self.log.append(
            batch_id, changes_df.selectExpr("*", f"{utc_now()} AS loaded_at")
        )
        self.log.compact_if_scattered()

    def _correction_batch(self) -> int:
        """Return the next unused batch ID between the stream's last batch and its next one."""
        return max(self.log.batches(), default=-BATCHES_PER_TRIGGER) + 1

    def _live_rows(self) -> DataFrame:
        inserts_df = self.log.read().filter("change_action = 'INSERT'")
        correction_batch_ids = [
            batch_id
            for batch_id in self.log.batches()
            if batch_id % BATCHES_PER_TRIGGER
        ]
        if not correction_batch_ids:
            return inserts_df
        deletes_df = union_all(map(self.log.increment, correction_batch_ids)).filter(
            "change_action = 'DELETE'"
        )
        return inserts_df.join(
            deletes_df.selectExpr(*_ROW_ID_COLUMNS), _ROW_ID_COLUMNS, "left_anti"
        )


class Statement(NamedTuple):
    """One operation on the clean table: a ``load``, or a manual ``delete`` or ``insert``."""

    number: int
    kind: str
    loaded_at: datetime | None

    def stamps(self) -> list[Sql]:
        """Return SQL expressions for the ``kind`` and ``loaded_at`` audit columns."""
        loaded_at_expr = (
            f"cast({literal(self.loaded_at)} AS timestamp_ntz) AS loaded_at"
        )
        return [f"{literal(self.kind)} AS kind", loaded_at_expr]


class CleanSales:
    """The typed sales table with one amount per date, synchronized from a raw table's change log.

    Each load and each manual change is one `Statement` and one table batch, regardless of
    micro-batch boundaries. Stop the stream before modifying the table manually.
    """

    def __init__(self, folder: Folder):
        self.table = ChangeTable(
            folder / "sales", SALE_KEY, stamps=["kind", "loaded_at"]
        )
        self.rejected = Table(folder / "rejected")
        self._checkpoint = folder / "checkpoint"

    def follow(
        self, raw_log: Table, every: str | None = MERGE_INTERVAL
    ) -> StreamingQuery:
        """Merge pending changes every minute by default; with ``every=None``, drain them and stop."""
        return stream_table(raw_log, CHANGE_SCHEMA, self.merge, self._checkpoint, every)

    def merge(self, batch_id: int, raw_changes_df: DataFrame) -> None:
        """Apply raw changes in arrival order and quarantine malformed records."""
        metadata_columns = [*_ARRIVAL_ORDER_COLUMNS, *CHANGE_COLUMNS]
        raw_df = raw_changes_df.selectExpr(*metadata_columns, *LAYOUT.values())
        with screened(raw_df, FIELDS, keep=metadata_columns) as (valid_df, rejected_df):

            def apply_changes() -> None:
                for load_time in get_micro_batch_load_times(raw_df, "loaded_at"):
                    if (position := [batch_id, batch_at(load_time)]) > self._position():
                        load_df = filter_by_load_time(valid_df, load_time)
                        net_changes_df = compute_net_changes(
                            self.table.read_if_exists(),
                            load_df,
                            SALE_KEY,
                            _ARRIVAL_ORDER_COLUMNS,
                        )
                        self._log(net_changes_df, "load", position)

            quarantine_rejected = partial(
                self.rejected.append, batch_id, rejected_df.hint("rebalance")
            )
            run_concurrently(self.table.spark, [apply_changes, quarantine_rejected])
        self.rejected.compact_if_scattered()

    def delete(self, condition: Sql) -> None:
        """Delete the rows matching ``condition``."""
        self._log(
            mark_as_changes(self.read().filter(condition), "DELETE"),
            "delete",
            self._position(),
        )

    def insert(self, df: DataFrame) -> None:
        """Insert rows with new dates. Null dates are skipped; duplicate input dates raise an error."""
        existing_df = self.read()
        df = enforce_schema(df, existing_df.schema).filter("sale_date IS NOT NULL")
        new_df = enforce_unique_keys(df, SALE_KEY).join(
            existing_df, SALE_KEY, "left_anti"
        )
        self._log(mark_as_changes(new_df, "INSERT"), "insert", self._position())

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        if not self.table.exists():
            return create_local_dataframe(self.table.spark, [], SALE_SCHEMA)
        return self.table.read()

    def changes(self) -> DataFrame:
        """Return every net change with its ``statement_no``, ``kind`` and ``loaded_at``."""
        if not self.table.exists():
            audit_exprs = Statement(0, "load", None).stamps()
            return mark_as_changes(self.read(), "INSERT").selectExpr(
                "*", *audit_exprs, "0L AS statement_no"
            )
        return self.table.changes().withColumnRenamed("batch_id", "statement_no")

    def statements(self) -> list[Statement]:
        """Return all statements in order, numbered from 1, including no-ops."""
        return [
            _build_statement(statement_no, **self.table.note(statement_no))
            for statement_no in self.table.batches()
        ]

    def restore(self, before: int | datetime, target_table: Table) -> None:
        """Write an earlier version of the table to ``target_table``, leaving the live table as is.

        Args:
            before: The statement number to restore to just before. A timestamp selects the first
                load at or after that time.
        """
        if isinstance(before, datetime):
            batch_ids = self.table.batches()
            search_key = [batch_at(before)]
            before = 1 + bisect_left(
                batch_ids, search_key, key=lambda batch_id: self._position(batch_id)[1:]
            )
        restored_df = self.table.before(before) if self.table.exists() else self.read()
        target_table.replace(len(target_table.batches()), restored_df)

    def _position(self, statement_no: int | None = None) -> list[int]:
        """Return the micro-batch ID and time of the last load as of a statement (default: latest)."""
        statement_no = statement_no or self.table.last_batch()
        return self.table.note(statement_no)["position"] if statement_no else []

    def _log(self, changes_df: DataFrame, kind: str, position: list[int]) -> None:
        metadata = {"kind": kind, "position": position}
        statement = _build_statement((self.table.last_batch() or 0) + 1, **metadata)
        self.table.merge(
            statement.number, changes_df.selectExpr("*", *statement.stamps()), metadata
        )


def _build_statement(statement_no: int, kind: str, position: list[int]) -> Statement:
    return Statement(
        statement_no,
        kind,
        batch_id_to_load_time(position[1]) if kind == "load" else None,
    )


def restore_all_versions(clean_sales: CleanSales, target_folder: Folder) -> DataFrame:
    """Restore the version before each statement and return their union with the live rows."""
    statements = clean_sales.statements()

    def restore_version(statement_no: int) -> DataFrame:
        restored_table = Table(target_folder / f"before-{statement_no}")
        clean_sales.restore(statement_no, restored_table)
        return restored_table.read()

    version_dfs = run_concurrently(
        target_folder.spark,
        [partial(restore_version, statement.number) for statement in statements],
    )
    live_statement = Statement(len(statements) + 1, "live", None)
    return union_all(
        df.selectExpr(f"{statement.number} AS statement_no", *statement.stamps(), "*")
        for statement, df in zip(
            [*statements, live_statement], [*version_dfs, clean_sales.read()]
        )
    )


class SalesWarehouse:
    """The raw and clean sales tables under one root folder."""

    def __init__(self, root: Folder):
        self.spark = root.spark
        self.raw = RawSales(root / "raw")
        self.clean = CleanSales(root / "clean")

    def run(
        self, landing_folder: Folder, every: str | None = MERGE_INTERVAL
    ) -> list[StreamingQuery]:
        """Start the file-to-raw ingestion stream and the raw-to-clean merge stream.

        With ``every=None``, both process the pending data and terminate before this returns.
        """
        return [
            self.raw.ingest(landing_folder, every),
            self.clean.follow(self.raw.log, every),
        ]

    def layers(self) -> dict[str, dict[str, Table | DataFrame]]:
        """Return the warehouse's tables by layer and name. All are empty until a file arrives."""
        raw_df = self.raw.read()
        rejected = self.clean.rejected
        rejected = rejected if rejected.exists() else raw_df.limit(0)
        return {
            "raw": {"sales": raw_df},
            "clean": {"sales": self.clean.read(), "rejected": rejected},
        }


def changes_since(restored_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Compare restored rows with live rows, setting ``since_then`` to deleted, changed or same."""
    live_amounts_df = live_df.selectExpr(*SALE_KEY, "struct(sale_amount) AS live")
    status_conditions = {
        "deleted": "live IS NULL",
        "same": "sale_amount <=> live.sale_amount",
    }
    status_expr = (
        f"{first_matching_label(status_conditions, default='changed')} AS since_then"
    )
    return restored_df.join(live_amounts_df, SALE_KEY, "left").selectExpr(
        *restored_df.columns, status_expr
    )
