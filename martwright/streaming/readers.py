"""Streaming readers for new CSV files and for rows appended to a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from martwright.sources.csv_files import CsvLayout, open_lines, scan_lines
from martwright.sources.folders import Folder, escape_glob
from martwright.sources.tables import BATCH_PREFIX, Table
from martwright.streaming.sinks import BatchHandler, run_stream

# By default Spark ignores files more than a week older than the newest file it has seen.
_ALL_FILES_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


def stream_csv_files(
    folder: Folder,
    layout: CsvLayout,
    handler: BatchHandler,
    checkpoint: Folder,
    trigger_interval: str | None = None,
    *,
    strict: bool,
    max_files: int | None = None,
) -> StreamingQuery:
    """Stream records from new CSV files under ``folder`` to ``handler``; see `run_stream`.

    Args:
        strict: If true, quoted values may span lines, a malformed record fails the stream, and
            ``line_no`` orders a batch by file time, path and position. Otherwise each line is a
            record, and malformed records are skipped.
        max_files: Maximum number of files per micro-batch, oldest first. Remaining files are
            deferred to later micro-batches.
    """

    def parse_batch(batch_id: int, raw_df: DataFrame) -> None:
        with open_lines(raw_df, layout, multiline=strict) as lines:
            handler(batch_id, lines.records() if strict else lines.sound())

    folder.create()
    reader = folder.spark.readStream.options(**_ALL_FILES_OPTIONS)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return run_stream(
        scan_lines(reader, folder.path, multiline=strict),
        parse_batch,
        checkpoint,
        trigger_interval,
    )


def stream_table(
    table: Table,
    schema: StructType | str,
    handler: BatchHandler,
    checkpoint: Folder,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Stream rows appended to ``table`` in order, without splitting batches; see `run_stream`.

    The backlog is processed first and a high-water mark is saved in the checkpoint. After that only
    later batches are read, so a trigger's cost scales with the time since the last start rather
    than with the table's age.
    """
    marker_folder = checkpoint / "drained"

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        # Spark shuffles even a single partition unless coalesce(1) tells it there is only one.
        handler(
            batch_id,
            batch_df.coalesce(1) if batch_df.rdd.getNumPartitions() == 1 else batch_df,
        )

    def start_query(interval: str | None) -> StreamingQuery:
        high_water_mark = max(map(int, marker_folder.names()), default=-1)
        pending_glob = f"{escape_glob(table.increments.root.path)}/{BATCH_PREFIX}{glob_numbers_above(high_water_mark)}"
        stream_df = (
            table.spark.readStream.options(**_ALL_FILES_OPTIONS)
            .schema(schema)
            .parquet(pending_glob)
        )
        return run_stream(stream_df, process_batch, checkpoint, interval)

    latest_batch_id = table.last_batch()
    query = start_query(None)
    if latest_batch_id is not None:
        (marker_folder / str(latest_batch_id)).create()
    return start_query(trigger_interval) if trigger_interval else query


def glob_numbers_above(number: int) -> str:
    """Return a glob matching integers greater than ``number``, or ``*`` if it is negative."""
    if number < 0:
        return "*"
    digits = str(number)
    same_length_patterns = [
        f"{digits[:position]}[{int(digit) + 1}-9]{'?' * (len(digits) - position - 1)}"
        for position, digit in enumerate(digits)
        if digit != "9"
    ]
    return "{" + ",".join([*same_length_patterns, f"[1-9]{'?' * len(digits)}*"]) + "}"
