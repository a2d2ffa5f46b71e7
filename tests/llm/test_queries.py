"""Tests for the jobs' summary columns and the CLI. Email addresses and tokens are synthetic."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martwright.llm import queries
from martwright.llm.__main__ import main
from tests.llm.corpus import read_reference_sql
from tests.support import to_multiset, data_folder, run_duckdb_sql


@pytest.fixture
def tables(tmp_path) -> str:
    texts = [
        None,
        "😀 ann@example.org, bo at example dot org",
        "é Token = '9f3a61c07be2d458'",
    ]
    rows = [
        {"doc_id": n, "text": text, "source": "web"} for n, text in enumerate(texts)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    return str(tmp_path)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_pii_counts_and_digest_exclude_obfuscated_spans(spark, tables):
    main(["personal_data_spans", "--tables", tables, "--output", f"{tables}/spans"])
    assert to_multiset(spark.read.parquet(f"{tables}/spans")) == to_multiset(
        [
            (0, 0, 0, 0, 0, digest(""), ""),
            (1, 1, 0, 0, 0, digest("email:2:17"), "email:2:17,email:19:40"),
            (2, 0, 0, 0, 0, digest(""), ""),
        ]
    )


def test_secret_spans_reports_counts_digest_and_verdicts(spark, tables):
    expected_spans = "assign:2:27,hex:11:27"
    assert to_multiset(queries.secret_spans(spark, tables)) == to_multiset(
        [
            (0, 0, 0, 0, digest(""), "", 0, 0, ""),
            (1, 0, 0, 0, digest(""), "", 0, 0, ""),
            (2, 1, 0, 1, digest(expected_spans), expected_spans, 2, 0, "live,live"),
        ]
    )


def test_source_mix_matches_reference_targets_and_samples_within_tolerance(spark):
    folder = data_folder("sf0.01")
    columns, expected = run_duckdb_sql(read_reference_sql("source_targets"), folder)
    mix_df = queries.source_mix(spark, folder)
    assert mix_df.dtypes[: len(columns)] == columns
    for actual_row, expected_row in zip(
        sorted(mix_df.collect()), sorted(expected), strict=True
    ):
        assert (
            actual_row[: len(columns)] == pytest.approx(expected_row)
            and actual_row.taken <= 2 * actual_row.size
        )
    source_totals_df = mix_df.groupBy("source", "target").agg(
        {"taken": "sum", "size": "max"}
    )
    assert source_totals_df.filter("abs(`sum(taken)` - target) > `max(size)`").isEmpty()
