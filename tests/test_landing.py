"""Test CSV ingestion with synthetic data, some of it intentionally malformed."""

import csv
import io
import os
from contextlib import suppress
from itertools import product

import pytest

from martwright.sources import csv_files, landing
from martwright.sources.csv_files import CsvLayout, read_seed
from martwright.sources.folders import Folder
from martwright.sources.tables import Table
from tests.support import to_multiset, write_file

LAYOUT = CsvLayout(["a", "b"], null_tokens=["", "NULL"])


@pytest.fixture
def table(folder) -> Table:
    return Table(folder / "landed")


def test_fully_quoted_lines_are_parsed_without_regex(frame, monkeypatch):
    monkeypatch.setattr(csv_files, "_FIELD", "(?!)")
    lines = frame("csv_line string", ('"1, 2","é"',), ('"",","',))
    assert to_multiset(csv_files.parse_well_formed_lines(lines, LAYOUT)) == to_multiset(
        [("1, 2", "é"), (None, ",")]
    )


def test_parser_matches_strict_csv_reader_on_all_short_lines(frame):
    raw_lines = [
        "".join(chars)
        for length in range(1, 10)
        for chars in product('",x', repeat=length)
    ]
    expected = []
    for line in raw_lines:
        with suppress(csv.Error):
            [fields] = csv.reader([line], strict=True)
            if len(fields) == 2:
                expected.append((line, *(field or None for field in fields)))
    lines = frame("text string, csv_line string", *zip(raw_lines, raw_lines))
    assert to_multiset(csv_files.parse_well_formed_lines(lines, LAYOUT)) == to_multiset(
        expected
    )


@pytest.fixture
def small_splits(spark, folder) -> Folder:
    """Return the test folder bound to a session that reads files in 2 KB input splits."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    return Folder(session, folder.path)


def test_files_are_scanned_once(spark, folder):
    path = write_file(folder, "x.csv", "a,b\n1,2\nshort\n")
    with csv_files.open_lines(
        csv_files.scan_lines(spark.read, str(path)), LAYOUT
    ) as lines:
        path.write_text("a,b\n8,9\nother\n")
        assert (to_multiset(lines.sound()), to_multiset(lines.malformed())) == (
            to_multiset([("1", "2")]),
            to_multiset([("short",)]),
        )


def test_read_seed_applies_schema_and_raises_on_malformed_values(spark, folder):
    schema = "id bigint, on date"
    valid_path = write_file(folder, "sound.csv", "id,on\n1,1995-10-30\n,\n")
    typed_rows = to_multiset(
        read_seed(spark, str(valid_path), schema), "id", "year(on)"
    )
    assert typed_rows == to_multiset([(1, 1995), (None, None)])
    with pytest.raises(Exception, match="junk.csv"):
        read_seed(
            spark, str(write_file(folder, "junk.csv", "id,on\n1,soon\n")), schema
        ).collect()
