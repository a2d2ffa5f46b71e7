"""Mix sources to target weights by systematic sampling, using only DataFrame functions.

Every document in a source has the same, usually fractional, expected number of copies. A prefix sum
of these values, shifted by a random offset per source, assigns each document an interval. The
document is emitted once per integer in that interval, so its expected count is rounded up or down.
Documents are ordered by size to keep each source's word count on target, not just its row count.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    log2,
    md5,
    pmod,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from martwright.llm.batches import column, as_utf8_text
from martwright.llm.prefix_sums import with_exclusive_prefix_sum
from martwright.llm.words import WORD_PATTERN
from martwright.operators.joins import lookup_join
from martwright.session import materialize

# Copy counts are summed as fixed-point integers, so sums are exact in any order.
_FIXED_POINT_SCALE = 2**24
_SIZE_CLASSES_PER_DOUBLING = 16
_MIN_LANES = 16
_DOCUMENTS_PER_LANE = 1_000_000


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a mix.

    Attributes:
        weights: A mapping from source name to weight, with unlisted sources defaulting to 0; or a
            sequence of weights assigned round-robin to the sources sorted by name, nulls last.
        total: The size of the mix, as a multiple of the total input size.
        max_repeats: Caps each source's target at this multiple of its size. The excess is
            redistributed among the other sources by weight.
        seed: Determines the sampling offsets and breaks ties. The same seed gives the same mix.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total: float = 1.0
    max_repeats: float = 2.0
    seed: int = 0


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per input row with the number of ``copies`` to include in the mix.

    The other columns are ``doc_id``, ``source``, ``size`` (word count), ``source_size``, ``target``
    (the source's target size) and ``taken`` (size times copies).

    Null or empty text has size 0, text is never truncated, and a source with no words has target 0.
    Null is a valid source and id. Ties in size are broken by a seeded hash. Duplicate rows each
    count, and their copies are split among them as evenly as possible. Other columns are ignored,
    and empty input produces empty output.
    """
    plan = _compute_copy_counts(docs, config, id_column, source_column, text_column)
    exploded = plan.withColumn("repeat", explode(sequence(lit(0), col("repeats") - 1)))
    exploded = exploded.withColumn("copies", expr("(copies + repeat) div repeats"))
    sampled_size = (col("size") * col("copies")).alias("taken")
    return exploded.select(
        "doc_id", "size", "source_size", "target", sampled_size, "source", "copies"
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Build the mix from `plan_mix`: one row per copy, with all columns and a 1-based ``copy_no``.

    An existing ``copy_no`` column is replaced. Rows with the same id, source and text are
    deduplicated to an arbitrary one, which is used for all of their copies.
    """
    key_columns = (id_column, source_column, text_column)
    plan = (
        _compute_copy_counts(docs, config, *key_columns)
        .filter("copies > 0")
        .select("row_key", "copies")
    )
    keyed = docs.select(
        _row_key(config, *key_columns).alias("row_key"), struct("*").alias("row")
    )
    keyed = keyed.dropDuplicates(["row_key"]).join(plan, "row_key")
    passthrough_columns = [name for name in docs.columns if name.lower() != "copy_no"]
    return keyed.select(
        *(col("row")[name].alias(name) for name in passthrough_columns),
        explode(sequence(lit(1), "copies")).alias("copy_no"),
    )


def source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``weight`` and ``target``, given one row per ``source`` with its ``source_size``.

    Uses water-filling: each target is the source's weight times a shared scale factor, capped at
    its limit. The factor grows until no more sources are capped, with one aggregation per step.
    """
    sources = materialize(_with_weights(sources, config.weights), "mix-sources")
    limit = col("source_size") * float(config.max_repeats)
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * scale > limit
        n_capped, total_size, capped_size, uncapped_weight = sources.select(
            count_if(is_capped),
            F.sum("source_size"),
            zeroifnull(F.sum(when(is_capped, limit))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(col("weight") * scale, limit))
        scale = (config.total * total_size - capped_size) / uncapped_weight
        prev_n_capped = n_capped


def _with_weights(sources: DataFrame, weights: Mapping | Sequence[float]) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    partitioned = sources.repartitionByRange(
        col("source").asc_nulls_last()
    ).withColumns({"range": spark_partition_id(), "unnamed": isnull("source")})
    partitioned = materialize(partitioned, "mix-source-ranges")
    ranked = with_exclusive_prefix_sum(
        partitioned, "rank", lit(1), [], ["range"], ["unnamed", "source"]
    )
    weight_array = array(*(lit(float(weight)) for weight in weights))
    return ranked.select(
        *sources.columns, weight_array[col("rank") % len(weights)].alias("weight")
    )


def _row_key(
    config: MixConfig, id_column: str, source_column: str, text_column: str
) -> Column:
    """Return a seeded 128-bit row key, which also breaks ties between rows of equal size."""
    key_fields = struct(
        lit(config.seed).alias("seed"),
        column(id_column).alias("id"),
        column(source_column).alias("source"),
        xxhash64(column(text_column)).alias("text"),
    )
    return unhex(md5(to_json(key_fields)))


def _compute_copy_counts(
    docs: DataFrame,
    config: MixConfig,
    id_column: str,
    source_column: str,
    text_column: str,
) -> DataFrame:
    """Compute ``copies`` for each distinct row, along with its input row count ``repeats``."""
    doc_sizes = docs.select(
        _row_key(config, id_column, source_column, text_column).alias("row_key"),
        column(id_column).alias("doc_id"),
        column(source_column).alias("source"),
        regexp_count(as_utf8_text(text_column), lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
    )
    doc_sizes = materialize(
        doc_sizes.groupBy(doc_sizes.columns).agg(count("*").alias("repeats")), "sizes"
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum(expr("size * repeats")).alias("source_size")
    )
    sampling_rate = zeroifnull(try_divide("target", "source_size"))
    targets = source_targets(sources, config).select(
        struct("source").alias("source_key"),
        "source_size",
        "target",
        F.round(sampling_rate * _FIXED_POINT_SCALE).cast("long").alias("due"),
        pmod(xxhash64(lit(config.seed), "source"), lit(_FIXED_POINT_SCALE)).alias(
            "offset"
        ),
    )
    n_buckets = max(_MIN_LANES, math.ceil(doc_sizes.count() / _DOCUMENTS_PER_LANE))
    bucketed = doc_sizes.withColumns(
        {
            "source_key": struct("source"),
            "size_class": floor(log2(col("size") + 1) * _SIZE_CLASSES_PER_DOUBLING),
            "lane": pmod(xxhash64("row_key"), lit(n_buckets)),
        }
    )
    bucketed = lookup_join(bucketed, targets, ["source_key"])
    expected_copies = col("due") * col("repeats")
    prefix_sums = with_exclusive_prefix_sum(
        bucketed,
        "before",
        expected_copies,
        ["source"],
        ["size_class", "lane"],
        ["size", "row_key"],
    )
    copies_expr = f"((offset + before) % {_FIXED_POINT_SCALE} + due * repeats) div {_FIXED_POINT_SCALE}"
    return prefix_sums.withColumn("copies", expr(copies_expr))
