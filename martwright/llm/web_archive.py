"""Write pages to WARC files with a merged capture index, and read them back.

A collection is a directory containing ``archives`` (the WARC files), ``runs`` (each file's sorted
index) and ``index`` (the merged index). Tasks access the archives through Arrow, so the directory
must be on a shared filesystem that Arrow supports: a mounted disk, HDFS or an object store. Spark
commits the runs, which are the source of truth for which files belong to the collection.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterator
from datetime import datetime
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    octet_length,
    sha2,
    struct,
    unhex,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.llm import warc_records as warc
from martwright.llm.batches import column, as_utf8_text
from martwright.llm.capture_index import (
    CAPTURES_PER_TASK,
    SORT_KEY,
    merge_runs,
    url_key,
)
from martwright.operators.joins import lookup_join
from martwright.session import materialize

MAX_ARCHIVE_BYTES = 2**30
MAX_ARCHIVE_RECORDS = 100_000

_ROW_BATCH_SIZE = 256
_READ_BYTES_PER_TASK = 64 * 2**20
_READ_SPLIT_BYTES = 2**20
_RUN_SCHEMA = (
    "url_key string, timestamp string, record_id string, page_id long, record_type string,"
    " payload_digest string, offset long, length long, archive string, rank int"
)
_RECORD_SCHEMA = (
    "page_id long, record_id string, record_type string, refers_to_id string, url string,"
    " payload binary, payload_digest string, url_key string, timestamp string, position long,"
    " capture_no long"
)


def write_collection(
    pages: DataFrame,
    directory: str,
    captured_at: Column,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 0,
    captures_per_task: int = CAPTURES_PER_TASK,
) -> DataFrame:
    """Write one record per row into a new collection and return its index; see `merge_runs`.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the lowest
    integer id becomes the response and the rest become revisits. ``captured_at`` is in UTC.

    Null HTML is stored as an empty payload, and payloads are never truncated. A null URL defaults
    to ``about:blank`` and a null timestamp to the Unix epoch. Null ids sort last, with ties broken
    by URL and timestamp. Duplicate rows produce identical records. Other columns are ignored, and
    empty input gives an empty collection.
    """
    timestamp = coalesce(
        captured_at.cast("timestamp_ntz"), expr("timestamp_ntz'1970-01-01'")
    )
    capture = struct(
        column(id_column).isNull().alias("unnamed"),
        column(id_column).cast("long").alias("page_id"),
        as_utf8_text(url_column).alias("url"),
        timestamp.alias("captured_at"),
    )
    captures = pages.select(
        capture.alias("capture"), as_utf8_text(html_column).alias("html")
    )
    captures = captures.withColumn("digest", unhex(sha2("html", 256)))
    originals = (
        captures.where(octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("capture").alias("original"), count("*").alias("copies"))
    )
    originals = materialize(
        originals.where("copies > 1").drop("copies"), "repeated-payloads"
    )
    records = lookup_join(captures, originals, ["digest"], "left")
    records = records.select(
        "capture", "original", col("html").cast("binary").alias("payload")
    )

    schema = to_arrow_schema(StructType.fromDDL(_RUN_SCHEMA))
    runs = records.mapInArrow(
        lambda x: _write_archives(x, f"{directory}/archives", schema), _RUN_SCHEMA
    )
    runs.write.parquet(f"{directory}/runs")
    runs = pages.sparkSession.read.schema(_RUN_SCHEMA).parquet(f"{directory}/runs")
    merge_runs(runs, captures_per_task).drop("rank").write.parquet(f"{directory}/index")
    return read_index(pages.sparkSession, directory)


def read_index(spark: SparkSession, directory: str) -> DataFrame:
    """Read a collection's merged index: one row per capture, with its record's location."""
    return spark.read.parquet(f"{directory}/index")


def read_records(index: DataFrame, directory: str) -> DataFrame:
    """Read the records referenced by the index rows, as stored in the archives.

    Revisits have an empty ``payload`` and a populated ``refers_to_id``. ``payload_digest`` is
    computed from the bytes read. Each task reads its archive byte ranges in offset order.
    """
    index_columns = [
        "archive",
        "offset",
        "length",
        "url_key",
        "timestamp",
        "position",
        "capture_no",
    ]
    split_id = expr(f"offset div {_READ_SPLIT_BYTES}")
    # Spark would size partitions by the small index entries, not by the records they reference.
    total_bytes = index.select(zeroifnull(F.sum("length"))).first()[0]
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(math.ceil(total_bytes / _READ_BYTES_PER_TASK), parallelism)
    entries = index.select(index_columns).repartition(n_partitions, "archive", split_id)
    entries = entries.sortWithinPartitions("archive", "offset")
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))
    return entries.mapInArrow(
        lambda x: _read_warc_batches(x, f"{directory}/archives", schema), _RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, whose page id is added as ``refers_to``.

    ``records`` is scanned three times, so it should be materialized first.
    """
    responses = records.where("record_type = 'response'")
    originals = responses.select(
        col("record_id").alias("refers_to_id"),
        col("page_id").alias("refers_to"),
        *columns,
    )
    revisits = records.where("record_type = 'revisit'").drop(*columns)
    revisits = lookup_join(
        revisits, originals.dropDuplicates(["refers_to_id"]), ["refers_to_id"], "left"
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from batch.slice(offset, _ROW_BATCH_SIZE).to_pylist()


def _capture_identity(capture: dict, digest: str) -> tuple[str, str, str]:
    """Return the WARC record id, target URI and date for a capture."""
    timestamp: datetime = capture["captured_at"]
    key = repr(
        (capture["page_id"], capture["url"], timestamp.isoformat(), digest)
    ).encode()
    record_id = uuid.UUID(bytes=hashlib.sha256(key).digest()[:16], version=5).urn
    return (
        record_id,
        warc.target_uri(capture["url"]),
        timestamp.isoformat(timespec="seconds") + "Z",
    )


def _record(row: dict) -> tuple[bytes, dict]:
    """Build the encoded WARC record and index entry for a page."""
    capture, payload = row["capture"], row["payload"]
    digest = warc.sha1_base32(payload)
    is_revisit = row["original"] not in (None, capture)
    record_id, target, date = _capture_identity(capture, digest)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if not capture["unnamed"]:
        fields["Page-ID"] = capture["page_id"]
    if is_revisit:
        original_id, original_target, original_date = _capture_identity(
            row["original"], digest
        )
        fields["WARC-Profile"] = warc.IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = f"<{original_id}>"
        fields["WARC-Refers-To-Target-URI"] = original_target
        fields["WARC-Refers-To-Date"] = original_date
    entry = {
        "url_key": url_key(target),
        "timestamp": "".join(filter(str.isdigit, date)),
        "record_id": record_id,
        "page_id": capture["page_id"],
        "record_type": fields["WARC-Type"],
        "payload_digest": digest,
    }
    block = warc.build_http_headers(len(payload)) + (b"" if is_revisit else payload)
    return warc.encode_record(fields, block), entry


def _write_archives(
    batches: Iterator[pa.RecordBatch], directory: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Write a partition's archives and yield a sorted run of index entries for each."""
    rows = _iter_rows(batches)
    for first_row in rows:
        writer, run = warc.ArchiveWriter(directory), []
        for row in chain([first_row], islice(rows, MAX_ARCHIVE_RECORDS - 1)):
            member, entry = _record(row)
            run.append(entry | {"offset": writer.append(member), "length": len(member)})
            if writer.size >= MAX_ARCHIVE_BYTES:
                break
        archive_name = writer.finish()
        run.sort(key=lambda entry: [entry[key] for key in SORT_KEY])
        for rank, entry in enumerate(run):
            entry.update(archive=archive_name, rank=rank)
        yield pa.RecordBatch.from_pylist(run, schema)


def _read_warc_batches(
    batches: Iterator[pa.RecordBatch], directory: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    filesystem, path = warc.resolve_filesystem(directory)
    for archive_name, entries in groupby(
        _iter_rows(batches), lambda entry: entry["archive"]
    ):
        with filesystem.open_input_file(f"{path}/{archive_name}") as archive:
            while chunk := list(islice(entries, _ROW_BATCH_SIZE)):
                records = [
                    x | _parse_warc_record(archive.read_at(x["length"], x["offset"]))
                    for x in chunk
                ]
                yield pa.RecordBatch.from_pylist(records, schema)


def _parse_warc_record(member: bytes) -> dict:
    fields, block = warc.decode_record(member)
    payload = warc.extract_http_payload(block)
    return {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "refers_to_id": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "url": fields["WARC-Target-URI"],
        "payload": payload,
        "payload_digest": warc.sha1_base32(payload),
    }
