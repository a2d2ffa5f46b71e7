"""Ingest staged CSV files into string-typed landing tables, exactly once and with file lineage.

Each batch's file list is committed together with its rows. Every few batches these lists are
consolidated into a ledger table, so only the names of new and recent files pass through the driver.
Row data never does.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.sql import literal
from martwright.functions.times import from_epoch_micros
from martwright.operators.frames import union_all
from martwright.session import create_local_dataframe
from martwright.sources.csv_files import CsvLayout, CsvLines, open_lines, scan_lines
from martwright.sources.folders import escape_glob
from martwright.sources.stage import Stage, StagedFile
from martwright.sources.tables import Table, batch_at, batch_id_to_load_time

FILE_LINEAGE_COLUMNS = ("src_file", "src_file_ts", "src_file_key")
LEDGER_AFTER_BATCHES = 16


def get_landed_files(table: Table, batch_id: int) -> list[StagedFile]:
    """Return the source files of a landing table batch, or an empty list if it was backfilled."""
    return [StagedFile(*file) for file in table.note(batch_id) or ()]


def find_new_files(
    stage: Stage, tables: Mapping[str, Table]
) -> dict[str, list[StagedFile]]:
    """Return, per feed, the staged files not yet ingested into the feed's landing table."""
    ledger_dfs, recent_keys = [], []
    for table in tables.values():
        ledger = Table(table.folder / "ledger")
        batch_ids = list(filter(ledger.needs, table.batches()))
        keys = [
            file.file_key
            for batch_id in batch_ids
            for file in get_landed_files(table, batch_id)
        ]
        if len(batch_ids) >= LEDGER_AFTER_BATCHES:
            existing_dfs = [ledger.read()] if ledger.exists() else []
            ledger.replace(
                batch_ids[-1], _keys(stage.spark, existing_dfs, keys).hint("rebalance")
            )
        else:
            recent_keys += keys
        if ledger.exists():
            ledger_dfs.append(ledger.read())
    landed_keys = (
        _keys(stage.spark, ledger_dfs, recent_keys)
        if ledger_dfs or recent_keys
        else None
    )
    return stage.files(*tables, except_keys=landed_keys)


def _keys(
    spark: SparkSession, ledger_dfs: list[DataFrame], extra_keys: list[str]
) -> DataFrame:
    return union_all(
        [*ledger_dfs, create_local_dataframe(spark, zip(extra_keys), "file_key string")]
    )


@contextmanager
def _opened(
    spark: SparkSession,
    files: Sequence[StagedFile],
    layout: CsvLayout,
    load_time: datetime,
    multiline: bool = False,
) -> Iterator[CsvLines]:
    """Yield the files' lines with `FILE_LINEAGE_COLUMNS` and the load time as ``ingested_at``."""
    lineage = create_local_dataframe(
        spark,
        files,
        "file_uri string, path string, src_file string, micros long, key string",
    ).selectExpr(
        "file_uri",
        "src_file",
        f"{from_epoch_micros('micros')} AS src_file_ts",
        "key AS src_file_key",
        f"{literal(load_time)} AS ingested_at",
    )
    scan = scan_lines(spark.read, [escape_glob(file.path) for file in files], multiline)
    with open_lines(
        scan, layout, multiline, [file.file_uri for file in files]
    ) as lines:
        yield replace(
            lines, rows=lines.rows.join(lineage.hint("broadcast"), "file_uri", "left")
        )


def land_records(
    table: Table, files: Sequence[StagedFile], layout: CsvLayout, load_time: datetime
) -> None:
    """Append the files' records with lineage. If any is malformed, fail and commit nothing.

    ``row_no`` orders the records within the load. It comes from the layout's field of that name if
    the source numbers its records, and otherwise follows file order, then record order.
    """
    row_no = "bigint(row_no)" if "row_no" in layout.fields else "line_no"
    with _opened(table.spark, files, layout, load_time, multiline=True) as lines:
        records = (
            lines.records()
            .selectExpr("*", f"{row_no} AS serial")
            .drop("row_no", "line_no")
        )
        table.append(
            batch_at(load_time),
            records.withColumnRenamed("serial", "row_no"),
            note=files,
        )


def land_lines(
    table: Table,
    quarantine: Table,
    files: Sequence[StagedFile],
    layout: CsvLayout,
    load_time: datetime,
) -> None:
    """Append the files' well-formed lines to ``table`` and malformed lines to ``quarantine``.

    If an earlier run stopped between the two writes, its malformed lines are quarantined first.
    """
    for batch_id in filter(quarantine.needs, table.batches()):
        with _opened(
            table.spark,
            get_landed_files(table, batch_id),
            layout,
            batch_id_to_load_time(batch_id),
        ) as lines:
            quarantine.append(batch_id, lines.malformed().hint("rebalance"))
    if (files or not table.exists()) and table.needs(batch_at(load_time)):
        with _opened(table.spark, files, layout, load_time) as lines:
            table.append(batch_at(load_time), lines.sound(), note=files)
            quarantine.append(batch_at(load_time), lines.malformed().hint("rebalance"))


class MalformedLoadError(ValueError):
    """Raised when a strict load is rejected because it contains malformed lines."""

    def __init__(self, malformed_lines: int):
        super().__init__(f"load aborted: {malformed_lines} malformed lines")
        self.malformed_lines = malformed_lines


def land_lines_strictly(
    table: Table, files: Sequence[StagedFile], layout: CsvLayout, load_time: datetime
) -> None:
    """Append the files' lines only if all of them are well-formed.

    Raises:
        MalformedLoadError: If any line is malformed. This is checked before anything is written.
    """
    with _opened(table.spark, files, layout, load_time) as lines:
        if malformed_count := lines.malformed().count():
            raise MalformedLoadError(malformed_count)
        table.append(batch_at(load_time), lines.sound(), note=files)
