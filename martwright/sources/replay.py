"""Replay archived loads one at a time, to rebuild a warehouse or to feed a stream.

An archive is partitioned by load in a single pass. Each load is then delivered by renaming its
folder, so delivery is atomic and the cost of a replay is independent of the number of loads.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame

from martwright.functions.sql import literal, quoted
from martwright.operators.frames import aggregate, select_columns
from martwright.operators.joins import broadcast_if_small, lookup_join
from martwright.session import run_concurrently
from martwright.sources.archive import sort_load_times
from martwright.sources.csv_files import QUOTED_CSV_OPTIONS
from martwright.sources.folders import Folder
from martwright.sources.stage import DELTA, HASH_MARK, INITIAL, Stage, folder_label
from martwright.sources.tables import Table, batch_at, batch_id_to_load_time

_FILE_KEY_COLUMNS = ["loaded_at", "src_file"]
_LINES_PER_PART = 1_000_000
_PARTITION_COLUMNS = ["load", "src_file"]
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _list_load_partitions(folder: Folder) -> dict[datetime, Folder]:
    """Return the ``load=`` partition folders under ``folder``, keyed by load time."""
    return {
        datetime.fromisoformat(unquote(name.removeprefix("load="))): folder / name
        for name in folder.names()
        if name.startswith("load=")
    }


def replay_into(
    table: Table, rows: DataFrame, load_time_col: str = "loaded_at"
) -> Iterator[int]:
    """Append the loads newer than the table's last batch, yielding each batch ID once committed."""
    if table.exists():
        rows = rows.filter(
            f"{quoted(load_time_col)} > {literal(batch_id_to_load_time(table.last_batch()))}"
        )
    outbox = Folder.scratch(table.spark, "outbox")
    rows.selectExpr("*", f"{quoted(load_time_col)} AS load").write.partitionBy(
        "load"
    ).parquet(outbox.path)
    for loaded_at, load_folder in sorted(_list_load_partitions(outbox).items()):
        table.append_folder(batch_at(loaded_at), load_folder, rows.schema)
        yield batch_at(loaded_at)
    if not table.exists():
        table.append(0, rows)
        yield 0


def _with_file_summary(lines: DataFrame) -> DataFrame:
    file_stats = aggregate(
        lines,
        _FILE_KEY_COLUMNS,
        "min(row_no) AS first_row_no",
        "count(*) AS file_lines",
    )
    with_stats = lookup_join(lines, broadcast_if_small(file_stats), _FILE_KEY_COLUMNS)
    return with_stats.selectExpr("*", "row_no = first_row_no AS is_header")


def mark_headers(lines: DataFrame) -> DataFrame:
    """Add ``is_header`` to archived lines: true for the first line of each file."""
    return select_columns(_with_file_summary(lines), lines.columns, "is_header")


class FileReplay:
    """Recreates the original CSV files of archived feeds and delivers them to a stage.

    Each file is split into parts according to its size, and is compressed if its name ends
    in ``.gz``.
    """

    def __init__(self, stage: Stage):
        self.stage = stage
        self._outbox = Folder.scratch(stage.spark, "outbox")

    def add_records(self, feed: str, rows: DataFrame, fields: Sequence[str]) -> None:
        """Prepare the files of a feed whose archive has one column per field.

        If the archive has a ``row_no`` that is not in ``fields``, records are written in its order.
        """
        sort_cols = (
            ["row_no"] if "row_no" in rows.columns and "row_no" not in fields else []
        )

        def write_csv(df: DataFrame, path: str, codec: str) -> None:
            if sort_cols:
                partitioned = df.repartitionByRange(*_PARTITION_COLUMNS, *sort_cols)
                partitioned = partitioned.sortWithinPartitions(
                    *_PARTITION_COLUMNS, *sort_cols
                )
            else:
                # Each part file must later be listed and opened. AQE splits only large files.
                partitioned = df.hint("rebalance", *_PARTITION_COLUMNS)
            writer = select_columns(
                partitioned, [*_PARTITION_COLUMNS, *fields]
            ).write.partitionBy(_PARTITION_COLUMNS)
            writer.csv(
                path,
                compression=codec,
                quoteAll=True,
                **QUOTED_CSV_OPTIONS,
                **_PRESERVE_WHITESPACE_OPTIONS,
            )

        self._write(
            feed,
            select_columns(rows, [*_FILE_KEY_COLUMNS, *sort_cols, *fields]),
            write_csv,
        )

    def add_lines(self, feed: str, lines: DataFrame) -> None:
        """Prepare the files of a feed whose archive has one row per line, headers included.

        A text file can't represent a null line or a line with an embedded line break. These are
        written as equally malformed lines: an empty line and an unclosed quote, respectively.
        """
        line_expr = r"""CASE
            WHEN contains(csv_line, '\r') OR contains(csv_line, '\n')
                THEN concat('"', translate(csv_line, '"\r\n', '   '))
            ELSE coalesce(csv_line, '')
        END"""
        num_parts = f"ceil(file_lines / {_LINES_PER_PART})"
        part_ids = f"if(is_header, sequence(0, {num_parts} - 1), array(pmod(hash(row_no), {num_parts})))"

        def write_lines(df: DataFrame, path: str, codec: str) -> None:
            partition_cols = [*_PARTITION_COLUMNS, "part"]
            sorted_df = df.repartition(*partition_cols).sortWithinPartitions(
                *partition_cols, "row_no"
            )
            writer = sorted_df.drop("row_no").write.partitionBy(partition_cols)
            writer.option("maxRecordsPerFile", 0).text(path, compression=codec)

        output_exprs = f"{line_expr} AS line", f"explode({part_ids}) AS part"
        self._write(
            feed,
            select_columns(
                _with_file_summary(lines), [*_FILE_KEY_COLUMNS, "row_no"], *output_exprs
            ),
            write_lines,
        )

    def deliver(self, backdate: bool = False) -> Iterator[datetime]:
        """Move the files to the stage one load at a time, yielding each load time once delivered.

        The first load goes to the initial folders and the others to the delta folders.

        Args:
            backdate: Set each file's modification time to its load time.
        """
        loads = defaultdict(list)
        for feed in self._outbox.names():
            for codec in (self._outbox / feed).names():
                for load_time, load_folder in _list_load_partitions(
                    self._outbox / feed / codec
                ).items():
                    loads[load_time].append(
                        (load_folder, f"{feed}/{batch_at(load_time)}-{codec}")
                    )
        for position, load_time in enumerate(sort_load_times(loads)):
            for load_folder, relative_path in loads[load_time]:
                if backdate:
                    load_folder.date_files(load_time)
                load_folder.move_to(
                    self.stage.folder / (DELTA if position else INITIAL) / relative_path
                )
            yield load_time

    def deliver_all(self, backdate: bool = False) -> datetime:
        """Deliver all loads and return the latest load time."""
        return max(self.deliver(backdate))

    def _write(
        self, feed: str, df: DataFrame, write_fn: Callable[[DataFrame, str, str], None]
    ) -> None:
        outbox = self._outbox / feed
        label = folder_label("src_file")

        def write_with_codec(codec: str) -> None:
            codec_df = df.filter(
                f"endswith(src_file, '.gz') = {codec == 'gzip'}"
            ).selectExpr(
                "loaded_at AS load",
                f"{label} AS src_file",
                "* EXCEPT (loaded_at, src_file)",
            )
            write_fn(codec_df, (outbox / codec).path, codec)

        run_concurrently(
            self.stage.spark,
            [partial(write_with_codec, "none"), partial(write_with_codec, "gzip")],
        )
        if outbox.has_any(f"*/*/src_file={HASH_MARK}*"):
            file_names = df.select("src_file").distinct()
            file_names = file_names.selectExpr(
                f"{label} AS label", "src_file AS long_name"
            )
            file_names.write.parquet((self.stage.long_names / uuid.uuid4().hex).path)
