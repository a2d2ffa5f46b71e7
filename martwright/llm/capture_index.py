"""Merge the sorted index runs of many archives into one index of capture histories.

Each archive provides a run of captures sorted by URL key and timestamp. Spark range-partitions the
runs into shards of bounded size, and one task per shard does a k-way merge of its slices with a
loser tree. Partition boundaries can fall within a URL's history, so a skewed URL with a third of
all captures spans many tasks. Row numbers are then offset to continue across partitions.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, max_by, when

from martwright.operators.joins import lookup_join
from martwright.session import materialize

T = TypeVar("T")

CAPTURES_PER_TASK = 250_000

# Index sort order. The record ID is only a tiebreaker, so the order is independent of partitioning.
SORT_KEY = ("url_key", "timestamp", "record_id")

_DEFAULT_PORTS = {"http": "80", "https": "443"}
_URL = re.compile(
    r"([a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?(.*))?"
)
_EXHAUSTED = object()


def url_key(url: str) -> str:
    """Canonicalize a URL to the SURT form used in CDX files: ``com,example)/path?a=1&b=2``.

    Ignores case, scheme, user info, ``www``, default ports, trailing slashes, the fragment and
    query parameter order. Strings that aren't URLs are only lowercased.
    """
    match = _URL.fullmatch(url.lower().partition("#")[0])
    if not match:
        return url.lower()
    scheme, host, port, path, query = match.groups("")
    host = re.sub(r"^www\d*\.", "", host.rstrip("."))
    if not re.fullmatch(r"[\d.]+|\[.*\]", host):
        host = ",".join(reversed(host.split(".")))
    port = "" if port in ("", _DEFAULT_PORTS.get(scheme)) else f":{port}"
    query = query and "?" + "&".join(sorted(query.split("&")))
    return f"{host}{port}){path.rstrip('/') or '/'}{query}"


def loser_tree_merge(runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Lazily merge sorted runs. The merge is stable: ties go to the earlier run.

    Each internal node of the tournament tree stores the run that lost there. When the winning run
    advances, only its path to the root is recomputed, with one comparison per level.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, _EXHAUSTED) for iterator in iterators]
    num_runs = len(iterators)

    def precedes(i: int, j: int) -> bool:
        if heads[i] is _EXHAUSTED or heads[j] is _EXHAUSTED:
            return heads[j] is _EXHAUSTED
        return heads[i] <= heads[j] if i < j else heads[i] < heads[j]

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )
    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not _EXHAUSTED:
        yield heads[winner]
        heads[winner] = next(iterators[winner], _EXHAUSTED)
        node = (winner + num_runs) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def merge_runs(
    runs: DataFrame, captures_per_task: int = CAPTURES_PER_TASK
) -> DataFrame:
    """Merge ``runs`` and add two 1-based row numbers: ``position`` within the whole index and
    ``capture_no`` within each URL key.

    ``runs`` must have the `SORT_KEY` columns, ``archive`` (the run ID) and ``rank`` (the position in
    the run), all non-null. It is scanned three times, so it is best materialized first. Empty input
    returns an empty result.
    """
    runs = runs.drop("shard", "position", "capture_no")
    parallelism = runs.sparkSession.sparkContext.defaultParallelism
    num_shards = max(math.ceil(runs.count() / captures_per_task), parallelism)
    partitioned = runs.repartitionByRange(num_shards, *SORT_KEY, "archive", "rank")
    partitioned = partitioned.sortWithinPartitions("archive", "rank")
    schema = f"{runs.schema.toDDL()}, shard int, position long, capture_no long"
    merged = materialize(partitioned.mapInArrow(_merge_shard, schema), "merged-runs")

    shard_stats = merged.groupBy("shard").agg(
        count("*").alias("captures"),
        F.min("url_key").alias("first_key"),
        F.max("url_key").alias("last_key"),
        max_by("capture_no", "position").alias("last_captures"),
    )
    shard_window = Window.orderBy("shard")
    running_total = F.sum("last_captures").over(
        Window.partitionBy("last_key").orderBy("shard")
    )
    continues_key = lag("last_key").over(shard_window) == col("first_key")
    shard_offsets = shard_stats.withColumn("so_far", running_total).select(
        "shard",
        "first_key",
        (F.sum("captures").over(shard_window) - col("captures")).alias("before"),
        when(continues_key, lag("so_far").over(shard_window))
        .otherwise(0)
        .alias("earlier"),
    )
    with_offsets = lookup_join(
        merged, materialize(shard_offsets, "index-carries"), ["shard"]
    )
    return with_offsets.select(
        *runs.columns,
        expr("position + before").alias("position"),
        expr("capture_no + if(url_key = first_key, earlier, 0)").alias("capture_no"),
    )


def _group_boundaries(values: pa.ChunkedArray) -> np.ndarray:
    """Return the start offset of each group of consecutive equal values, plus the end offset."""
    return np.append(0, pc.run_end_encode(values.combine_chunks()).run_ends.to_numpy())


def _merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    shard = pa.Table.from_batches(batches)
    entries = list(
        zip(*(shard[name].to_pylist() for name in SORT_KEY), range(len(shard)))
    )
    slices = [
        entries[start:end]
        for start, end in pairwise(_group_boundaries(shard["archive"]))
    ]
    shard = shard.take([entry[-1] for entry in loser_tree_merge(slices)])

    key_offsets = _group_boundaries(shard["url_key"])
    positions = np.arange(1, len(shard) + 1)
    new_columns = {
        "shard": np.full(len(shard), TaskContext.get().partitionId(), np.int32),
        "position": positions,
        "capture_no": positions - np.repeat(key_offsets[:-1], np.diff(key_offsets)),
    }
    for name, values in new_columns.items():
        shard = shard.append_column(name, pa.array(values))
    yield from shard.to_batches()
