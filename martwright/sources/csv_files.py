"""Read CSV files by position into string columns.

Every file has one header line, which is always skipped, and may be compressed. Files are scanned
once as plain text, split according to their size, and parsed with native Spark SQL expressions.
Spark's built-in CSV parser is avoided because it lets an unclosed quote consume the rest of a file,
alters line breaks inside values and treats the first non-blank line as the header.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from martwright.functions.parsing import null_if_token
from martwright.functions.sql import Sql, evaluate_once, column_list, literal, quoted
from martwright.operators.frames import aggregate, columns_except, select_columns
from martwright.session import kept, create_local_dataframe

QUOTED_CSV_OPTIONS = {"header": True, "escape": '"'}

FILE_URI = "_metadata.file_path AS file_uri"

# A quote that is still unclosed after this many lines is treated as malformed and fails the load.
MAX_RECORD_LINES = 1_000_000

# Maximum number of lines that one task sorts when detecting multiline records.
BLOCK_LINES = 200_000

_UNCLOSED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'{_UNCLOSED_FIELD_PATTERN}"|(?!")[^,]*+'
_UNCLOSED_QUOTE_PATTERN = literal(rf"\A(?:(?:{_FIELD}),)*+{_UNCLOSED_FIELD_PATTERN}\z")
# Removes every quote from a line of quoted fields, unless a value itself contains one.
_LINE_WITHOUT_FIELD_QUOTES = r"""replace(concat('",', csv_line, ',"'), '","', '\n')"""
_ALL_FIELDS_QUOTED = f"""NOT contains({_LINE_WITHOUT_FIELD_QUOTES}, '"')"""
_HAS_UNCLOSED_QUOTE = f"""(
    contains(csv_line, '"') AND NOT ({_ALL_FIELDS_QUOTED}) AND rlike(csv_line, {_UNCLOSED_QUOTE_PATTERN})
)"""
_FILE_SPLIT_COLUMNS = ["file_uri", "split_start"]


@dataclass(frozen=True)
class CsvLayout:
    """The field names of a CSV feed in file order, and the tokens that represent null."""

    fields: Sequence[str]
    null_tokens: Sequence[str]

    @property
    def schema(self) -> StructType:
        """The record schema, with every field typed as a string."""
        return StructType([StructField(name, StringType()) for name in self.fields])

    def values(self) -> list[Sql]:
        """Return one select expression per field that converts null tokens to null."""
        columns = map(quoted, self.fields)
        return [
            f"{null_if_token(column, self.null_tokens)} AS {column}"
            for column in columns
        ]


def scan_lines(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    multiline: bool = False,
) -> DataFrame:
    """Read every line of the files with its file metadata, as input for `open_lines`.

    Args:
        multiline: Allow line breaks in quoted values. Carriage returns are preserved as data.
    """
    lines = reader.text(paths, lineSep="\n" if multiline else None)
    return lines.selectExpr(
        "value AS csv_line",
        FILE_URI,
        "_metadata.file_block_start AS split_start",
        "unix_micros(_metadata.file_modification_time) AS file_time",
    )


@dataclass(frozen=True)
class CsvLines:
    """The non-header lines of a set of files. Extra columns in ``rows`` are passed through.

    Attributes:
        rows: Each ``csv_line`` with its ``file_uri``, a ``line_no`` that is global across files,
            and ``spanning``: whether any line of its file ends inside quotes.
        spanning_lines: The total line count of the files flagged as ``spanning``.
    """

    rows: DataFrame
    layout: CsvLayout
    spanning_lines: int

    def sound(self) -> DataFrame:
        """Return the parsed fields of each line that is a well-formed record on its own."""
        return parse_well_formed_lines(
            self.rows.drop("file_uri", "line_no", "spanning"), self.layout
        )

    def malformed(self) -> DataFrame:
        """Return the lines that are not well-formed records on their own."""
        lines = self.rows.drop("file_uri", "line_no", "spanning")
        return lines.filter(f"NOT {is_well_formed(self.layout)}")

    def record_texts(self) -> DataFrame:
        """Return each record, well-formed or not, as one ``csv_line`` with its first ``line_no``.

        Records may end in LF, CRLF or a mix of both. Empty lines between records are skipped.
        """
        records = self.rows.filter("NOT spanning")
        if self.spanning_lines:
            merged = _merge_multiline_records(
                self.rows.filter("spanning"), self.spanning_lines > BLOCK_LINES
            )
            records = records.unionByName(merged)
        other_cols = columns_except(records, "csv_line", "spanning")
        text = r"if(endswith(csv_line, '\r'), left(csv_line, length(csv_line) - 1), csv_line)"
        return select_columns(
            records, other_cols, evaluate_once(f"{text} AS csv_line")
        ).filter("csv_line <> ''")

    def records(self) -> DataFrame:
        """Parse `record_texts` into fields plus ``line_no``. A malformed record fails the job."""
        records = self.record_texts()
        other_cols = columns_except(records, "csv_line")
        split_df = select_columns(
            records,
            other_cols,
            evaluate_once(f"{_split_raw_fields(self.layout)} AS _fields"),
        )
        validated = split_df.filter(
            _assert_well_formed(_has_all_fields("_fields", self.layout))
        )
        return _extract_named_fields(validated.drop("file_uri"), self.layout)


@contextmanager
def open_lines(
    scan: DataFrame,
    layout: CsvLayout,
    multiline: bool = False,
    file_order: Sequence[str] = (),
) -> Iterator[CsvLines]:
    """Read a `scan_lines` result once and cache its lines for the duration of the context.

    Files are ordered by ``file_order``, or else by modification time and path. One row per split is
    collected to the driver, which is no more than Spark already holds to plan the scan.
    """
    with kept(
        scan.selectExpr("*", "monotonically_increasing_id() AS line_id")
    ) as lines:
        splits = aggregate(
            lines,
            [*_FILE_SPLIT_COLUMNS, "file_time"],
            "min(line_id) AS first_id",
            "count(*) AS lines",
            f"bool_or({multiline} AND {_HAS_UNCLOSED_QUOTE}) AS opens_quote",
        ).collect()
        file_ranks = {uri: rank for rank, uri in enumerate(file_order)}
        splits.sort(
            key=lambda x: (
                file_ranks.get(x.file_uri, 0),
                x.file_time,
                x.file_uri,
                x.split_start,
            )
        )
        multiline_uris = {split.file_uri for split in splits if split.opens_quote}
        split_offsets, line_offset = [], 0
        for uri, start, _, first_id, count, _ in splits:
            split_offsets.append(
                (uri, start, first_id, line_offset, uri in multiline_uris)
            )
            line_offset += count
        schema = "file_uri string, split_start long, first_id long, before long, spanning boolean"
        with_offsets = lines.join(
            create_local_dataframe(scan.sparkSession, split_offsets, schema).hint(
                "broadcast"
            ),
            _FILE_SPLIT_COLUMNS,
        )
        rows = with_offsets.filter("split_start > 0 OR line_id > first_id").selectExpr(
            "csv_line", "file_uri", "before + line_id - first_id AS line_no", "spanning"
        )
        yield CsvLines(
            rows, layout, sum(x.lines for x in splits if x.file_uri in multiline_uris)
        )


def _merge_multiline_records(lines: DataFrame, use_blocks: bool) -> DataFrame:
    """Concatenate the lines of each multiline record.

    Each block of lines is evaluated for both possible entry states, outside and inside quotes. This
    lets all blocks of a file run in parallel. One summary row per block then resolves the state.
    """
    block_keys = ["file_uri", "block"] if use_blocks else ["file_uri"]
    quote_stays_open = f"""rlike(concat('"', csv_line), {_UNCLOSED_QUOTE_PATTERN})"""
    transition = f"array(int({_HAS_UNCLOSED_QUOTE}), int({quote_stays_open})) AS effect"
    states = _compute_quote_states(
        lines.selectExpr("*", transition, f"line_no div {BLOCK_LINES} AS block"),
        block_keys,
    )
    if use_blocks:
        states = states.join(_compute_block_entry_states(states), block_keys)
    else:
        states = states.selectExpr("*", "0 AS entry", "bigint(NULL) AS begun_at")
    record_lines = states.selectExpr(
        "*", "coalesce(record_starts[entry], begun_at) AS first_line"
    )
    record_lines = record_lines.filter(
        _assert_well_formed(f"line_no - first_line < {MAX_RECORD_LINES}")
    )
    text = r"array_join(sort_array(collect_list(struct(line_no, csv_line))).csv_line, '\n')"
    other_cols = map(quoted, columns_except(lines, "csv_line", "line_no"))
    records = aggregate(
        record_lines, [*other_cols, "first_line"], f"{text} AS csv_line"
    )
    return records.withColumnRenamed("first_line", "line_no")


def _compute_quote_states(transitions: DataFrame, run: Sequence[str]) -> DataFrame:
    """Track the quote state (1 inside, 0 outside) over lines or blocks, partitioned by ``run``.

    Each row's ``effect`` maps its input state to its output state: it either sets a fixed state,
    preserves the state or flips it. Adds the state ``before`` and ``after`` each row and the latest
    ``record_starts``, each as an array indexed by the partition's initial state.
    """
    window_spec = f"PARTITION BY {column_list(run)} ORDER BY line_no"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    last_reset = f"last(if(effect[0] = effect[1], effect[0] + flips, NULL), true) {running_window}"
    state_after = _for_each_quote_state("int((coalesce(settled, {state}) + flips) % 2)")
    record_starts = _for_each_quote_state(
        f"max(if(before[{{state}}] = 0, line_no, NULL)) {running_window}"
    )
    return (
        transitions.selectExpr(
            "*", f"count_if(effect[0] > effect[1]) {running_window} AS flips"
        )
        .selectExpr("*", f"{last_reset} AS settled")
        .selectExpr("*", f"{state_after} AS after")
        .selectExpr("*", f"lag(after, 1, array(0, 1)) OVER ({window_spec}) AS before")
        .selectExpr("*", f"{record_starts} AS record_starts")
    )


def _for_each_quote_state(value: str) -> Sql:
    return f"array({value.format(state=0)}, {value.format(state=1)})"


def _compute_block_entry_states(states: DataFrame) -> DataFrame:
    """Return each block's ``entry`` state and the last record start before it (``begun_at``)."""
    blocks = aggregate(
        states,
        ["file_uri", "block"],
        "max(line_no) AS line_no",
        "max_by(after, line_no) AS effect",
        "max_by(record_starts, line_no) AS last_starts",
    )
    preceding_window = "PARTITION BY file_uri ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prev_record_start = (
        f"max(last_starts[before[0]]) OVER ({preceding_window}) AS begun_at"
    )
    block_states = _compute_quote_states(blocks, ["file_uri"])
    return block_states.selectExpr(
        "file_uri", "block", "before[0] AS entry", prev_record_start
    )


def _assert_well_formed(is_valid: Sql) -> Sql:
    return f"assert_true({is_valid}, concat('malformed record in ', file_uri)) IS NULL"


def read_seed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a manually maintained seed CSV as typed columns. A type mismatch fails the job."""
    return spark.read.options(**QUOTED_CSV_OPTIONS, mode="FAILFAST").csv(path, schema)


def write_seed(rows: DataFrame, path: str) -> None:
    """Write rows to a new folder in the format that `read_seed` expects."""
    rows.write.options(**QUOTED_CSV_OPTIONS).csv(path)


def is_well_formed(layout: CsvLayout) -> Sql:
    """Build a predicate that ``csv_line`` has exactly the layout's field count; false for null.

    A field that starts with a quote extends to its closing quote, which must end the field. Inside
    it, a doubled quote is an escaped quote. Other quotes and all backslashes are literal data.
    """
    return _has_all_fields(_split_single_line_fields(layout), layout)


def parse_well_formed_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse the well-formed lines into the layout's fields, placed after the other columns."""
    other_cols = columns_except(lines, "csv_line")
    split_df = select_columns(
        lines,
        other_cols,
        evaluate_once(f"{_split_single_line_fields(layout)} AS _fields"),
    )
    return _extract_named_fields(
        split_df.filter(_has_all_fields("_fields", layout)), layout
    )


def _extract_named_fields(split_df: DataFrame, layout: CsvLayout) -> DataFrame:
    other_cols = columns_except(split_df, "_fields")
    field_exprs = [
        f"{_unquote_field(f'get(_fields, {position})')} AS {quoted(name)}"
        for position, name in enumerate(layout.fields)
    ]
    return select_columns(
        select_columns(split_df, other_cols, *field_exprs), other_cols, *layout.values()
    )


def _split_single_line_fields(layout: CsvLayout) -> Sql:
    return rf"if(contains(csv_line, '\r') OR contains(csv_line, '\n'), NULL, {_split_raw_fields(layout)})"


def _split_raw_fields(layout: CsvLayout) -> Sql:
    """Build an expression that splits ``csv_line`` into raw fields for `_unquote_field`.

    Most lines quote either none of their fields or all of them, and need no regex.
    """
    record_pattern = rf"\A(?:(?:{_FIELD}),){{{len(layout.fields) - 1}}}+(?:{_FIELD})\z"
    return rf"""CASE
        WHEN NOT contains(csv_line, '"') THEN split(csv_line, ',')
        WHEN {_ALL_FIELDS_QUOTED} AND NOT contains(csv_line, '\n')
            THEN split(replace(substr(csv_line, 2, length(csv_line) - 2), '","', '\n'), '\n')
        WHEN rlike(csv_line, {literal(record_pattern)})
            THEN regexp_extract_all(concat(csv_line, ','), {literal(f"({_FIELD}),")}, 1)
    END"""


def _has_all_fields(fields: Sql, layout: CsvLayout) -> Sql:
    return f"(array_size({fields}) <=> {len(layout.fields)})"


def _unquote_field(field: Sql) -> Sql:
    inner = f"substr({field}, 2, length({field}) - 2)"
    return f"""if(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""
