"""Helpers shared by the tests."""

from __future__ import annotations

import gzip
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, Row

from martwright.sources.folders import Folder
from martwright.sources.tables import BatchFolders

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def data_folder(scale: str) -> str:
    """Return the source table folder for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def day(day_of_month: int) -> datetime:
    """Return midnight on the given day of March 2025, for use as a load or source timestamp."""
    return datetime(2025, 3, day_of_month)


def write_file(folder: Folder, name: str, text: str) -> Path:
    """Create a file under ``folder``, gzip-compressed if its name ends in ``.gz``."""
    path = Path(folder.path) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
    )
    return path


@contextmanager
def stop_before_writing(table: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` commits to ``table``, fail just before the next, and expect the block to raise."""
    original_add = BatchFolders.add
    commit_counter = count()

    def add_or_fail(self: BatchFolders, batch: int, written: Folder) -> None:
        if f"/{table}/" in self.root.path and next(commit_counter) >= after:
            raise RuntimeError("stopped by the test")
        original_add(self, batch, written)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(BatchFolders, "add", add_or_fail)
        yield


def _to_hashable(value):
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def to_multiset(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Return rows as a multiset of tuples, optionally selecting ``columns`` from a DataFrame."""
    if isinstance(rows, DataFrame):
        rows = (rows.selectExpr(*columns) if columns else rows).collect()
    return Counter(map(_to_hashable, rows))


def run_duckdb_sql(sql: str, folder: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query a folder's tables with DuckDB and return the schema (as Spark dtypes) and the rows."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(sql)
        type_names = [
            str(dtype).lower().replace("varchar[]", "array<string>")
            for dtype in result.types
        ]
        spark_types = [
            _SPARK_TYPES.get(type_name, type_name) for type_name in type_names
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def _row_sort_key(row: Sequence) -> str:
    return repr(
        [f"{value:.6g}" if isinstance(value, float) else value for value in row]
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_matches_sql(
    result_df: DataFrame, sql: str, folder: str, generated: Sequence[str] = ()
) -> list[Row]:
    """Assert that column names, types and rows match the reference SQL, and return the rows.

    ``generated`` columns are absent from the SQL result and only need to be non-null.
    """
    expected_schema, expected = run_duckdb_sql(sql, folder)
    assert [
        column for column in result_df.dtypes if column[0] not in generated
    ] == expected_schema

    rows = result_df.collect()
    assert all(row[name] is not None for row in rows for name in generated)
    actual = [tuple(row[name] for name, _ in expected_schema) for row in rows]
    missing = sorted(
        (to_multiset(expected) - to_multiset(actual)).elements(), key=_row_sort_key
    )
    unexpected = sorted(
        (to_multiset(actual) - to_multiset(expected)).elements(), key=_row_sort_key
    )
    assert len(missing) == len(
        unexpected
    ), f"missing {missing[:3]}, surplus {unexpected[:3]}"
    for expected_row, actual_row in zip(missing, unexpected):
        assert all(
            map(_is_close, expected_row, actual_row)
        ), f"expected {expected_row}, found {actual_row}"
    return rows


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]
