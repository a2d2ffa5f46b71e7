import base64
import gzip
import hashlib
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from martwright.llm import queries, warc_records
from martwright.llm.capture_index import SORT_KEY, loser_tree_merge, url_key
from martwright.llm.web_archive import read_records, resolve_revisits, write_collection
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset

PAGE_SCHEMA = "page_id long, url string, html string, seen timestamp_ntz"


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=9))
def test_loser_tree_merge_is_stable(runs):
    runs = [
        [float(x) if run_index % 2 else x for x in run]
        for run_index, run in enumerate(runs)
    ]
    assert repr(list(loser_tree_merge(runs))) == repr(
        sorted(x for run in runs for x in run)
    )


@pytest.mark.parametrize(
    "url, key",
    [
        (
            "HTTPS://user@WWW.Example.com:443/A/b/?z=1&a=2#top",
            "com,example)/a/b?a=2&z=1",
        ),
        ("http://blog.example.com:8080", "com,example,blog:8080)/"),
        ("http://192.0.2.1/x?", "192.0.2.1)/x"),
        ("http://[::1]:80/", "[::1])/"),
        ("Not a URL", "not a url"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


def test_captures_stay_sorted_when_url_spans_multiple_merge_tasks(frame, tmp_path):
    rng = Random(0)
    start_time = datetime(2025, 3, 9, 1)
    urls = [f"http://www.site{n}.example/" for n in range(30)] + [
        "https://site7.example"
    ] * 20
    rows = [
        (
            n,
            rng.choice(urls),
            f"<p>{n % 50}",
            start_time + timedelta(minutes=rng.randrange(120)),
        )
        for n in range(400)
    ]
    pages_df = frame(PAGE_SCHEMA, *rows).repartition(5)
    index_df = write_collection(
        pages_df, str(tmp_path), col("seen"), captures_per_task=25
    )
    entries = index_df.orderBy("position").collect()

    assert [entry.position for entry in entries] == list(range(1, 401))
    assert entries == sorted(
        entries, key=lambda entry: [entry[name] for name in SORT_KEY]
    )
    assert len({entry.archive for entry in entries}) > 1
    keys = [entry.url_key for entry in entries]
    assert [x.capture_no for x in entries] == [
        n - keys.index(key) + 1 for n, key in enumerate(keys)
    ]
    expected_captures = to_multiset(
        (n, url_key(url), f"{captured_at:%Y%m%d%H%M%S}")
        for n, url, _, captured_at in rows
    )
    assert to_multiset(index_df, "page_id", "url_key", "timestamp") == expected_captures


@pytest.mark.parametrize("min_revisit_bytes, empty_refers_to", [(0, 1), (1, None)])
def test_edge_case_pages_round_trip(
    frame, tmp_path, min_revisit_bytes, empty_refers_to
):
    warc_like_html = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    large_html = "<p>long" * 400_000
    rows = [
        (1, None, None, None),
        (2, "http://a.example/\r\nWARC-Type: x é", "", None),
        (5, "http://a.example/", warc_like_html, None),
        *[(-3, "http://b.example/", warc_like_html, None)] * 2,
        (None, "http://c.example/", warc_like_html, None),
        (7, "http://d.example/", large_html, None),
    ]
    pages_df = with_conflicting_columns(frame(PAGE_SCHEMA, *rows))
    folder = f"file:{tmp_path}/a b%20"
    index_df = write_collection(
        pages_df, folder, col("seen"), min_revisit_bytes=min_revisit_bytes
    )
    records_df = resolve_revisits(read_records(index_df, folder), ["payload"])
    refers_to = [None, empty_refers_to, -3, None, None, -3, None]
    assert to_multiset(
        records_df, "page_id", "string(payload)", "refers_to", "record_type"
    ) == to_multiset(
        (row[0], row[2] or "", original_id, "revisit" if original_id else "response")
        for row, original_id in zip(rows, refers_to)
    )


def test_archive_is_standard_warc_and_retries_are_idempotent(tmp_path):
    def write_archive() -> str:
        writer = warc_records.ArchiveWriter(str(tmp_path))
        for block in (b"one", b""):
            writer.append(warc_records.encode_record({"WARC-Type": "resource"}, block))
        return writer.finish()

    assert write_archive() == write_archive()
    [archive] = Path(tmp_path).iterdir()
    content = gzip.decompress(archive.read_bytes())
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: resource\r\n")
    assert b"Content-Length: 3\r\n\r\none\r\n\r\nWARC/1.1" in content
    with pytest.raises(ValueError, match="whole WARC record"):
        warc_records.decode_record(gzip.compress(content[: content.index(b"one") + 2]))


@pytest.mark.parametrize("pages", [[], [(9, "u", "é", None), (4, "v", "é", None)]])
def test_round_trip_query_reports_full_payload_for_revisits(
    spark, frame, tmp_path, pages
):
    frame(PAGE_SCHEMA, *pages).write.parquet(str(tmp_path / "pages.parquet"))
    digest = base64.b32encode(hashlib.sha1("é".encode()).digest()).decode()
    expected = [(4, 2, digest, "response", None), (9, 2, digest, "revisit", 4)][
        : len(pages)
    ]
    assert (
        sorted(
            row[:5]
            for row in queries.archive_round_trip(spark, str(tmp_path)).collect()
        )
        == expected
    )
