"""Group near-duplicate candidates by their rarest shared keys (prefix filtering).

Keys are ordered by document frequency. Two texts that share ``t`` keys still share one after each
drops its ``t - 1`` most frequent, so boilerplate is pruned without losing any pair. Each key is
then represented by its *anchor*, the smallest node ID among the texts that contain it.

Each member of a ``group`` has a ``node`` ID, a ``weight`` in bytes, the ``root`` it is known to be
connected to, and a ``typicality`` score that measures how frequent its keys are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    log,
    posexplode,
    size,
    sort_array,
    struct,
)

from martwright.llm.components import connected_components
from martwright.llm.order_minhash import OrderMinHash
from martwright.operators.frames import columns_except
from martwright.operators.joins import lookup_join
from martwright.session import materialize

_MEMBER_COLUMNS = ("group", "node", "root", "weight", "typicality")
_ROUNDING_TOLERANCE = 1e-6


def group_by_sketch(texts: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Assign each text to one group with all its candidates, dropping texts that have none.

    ``texts`` must have the columns ``node``, ``weight`` and ``sketches``.
    """
    keyed = texts.select("node", "weight", col("sketches").alias("keys"))
    typicality = F.sum(log("n")).alias("typicality")
    prefixes = _select_rarest_anchors(keyed, lit(minhash.least_agreement), typicality)
    prefixes = materialize(
        prefixes.withColumn("anchors", array_distinct("anchors")), "rare-sketches"
    )
    roots = connected_components(prefixes.select("node", explode("anchors")))
    members = prefixes.join(roots, "node", "left")
    members = members.withColumns(
        {"group": coalesce("root", "node"), "root": col("node")}
    )
    return members.select(*_MEMBER_COLUMNS)


def group_by_shingle(members: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Build smaller, possibly overlapping groups so a ``stray`` shares one with each similar text.

    Each member has a ``length`` in shingles and ``keys``, its shingles that are absent from the
    group's ``typical`` text. Its other shingles are treated as the most frequent and never listed,
    so the cost of many near copies depends only on their edits. Two texts can overlap only in their
    rarest shared shingle and more frequent ones. This bound gives each output member a ``reach``:
    the maximum length of a text it can be similar to in that group.
    """
    core_size = (col("length") - size("keys")).alias("core")
    texts = members.select(
        *_MEMBER_COLUMNS[1:], "stray", "length", "typical", "keys", core_size
    )
    min_shared = ceil(col("length") * minhash.similarity - _ROUNDING_TOLERANCE) - col(
        "core"
    )
    by_core = texts.filter(min_shared <= 0).selectExpr(
        "*", "typical AS group", "core AS overlap"
    )
    by_keys = (
        _select_rarest_anchors(texts, greatest(min_shared, lit(1)))
        .select("*", posexplode("anchors").alias("rarer", "group"))
        .groupBy(*_MEMBER_COLUMNS, "stray", "length")
        .agg(expr("max(shared - rarer + core) AS overlap"))
    )
    max_length = (
        col("overlap") * (1 + 1 / minhash.similarity)
        - col("length")
        + _ROUNDING_TOLERANCE
    )
    regrouped = by_keys.union(by_core.select(by_keys.columns)).withColumn(
        "reach", max_length
    )
    return filter_by_length(materialize(regrouped.drop("overlap"), "rare-shingles"))


def filter_by_length(members: DataFrame) -> DataFrame:
    """Keep the `group_by_shingle` members whose lengths allow a match involving a ``stray``."""
    bounds_sql = "struct(min(length) FILTER (WHERE {0}) AS length, max(reach) FILTER (WHERE {0}) AS reach)"
    group_bounds = members.groupBy("group").agg(
        expr(bounds_sql.format("true")).alias("anyone"),
        expr(bounds_sql.format("stray")).alias("strays"),
    )
    bounds = expr("if(stray, anyone, strays)")
    can_match = (bounds["length"] <= col("reach")) & (col("length") <= bounds["reach"])
    return (
        lookup_join(members, group_bounds, ["group"])
        .filter(can_match)
        .select(members.columns)
    )


def _select_rarest_anchors(
    texts: DataFrame, min_shared: Column, *extra_aggs: Column
) -> DataFrame:
    """Replace ``keys`` with the ``anchors`` of the keys that pass the prefix filter, rarest first.

    ``shared`` counts the keys that also occur in another text; texts below ``min_shared`` are dropped.
    ``extra_aggs`` aggregate over the shared keys and can use ``n``, each key's document frequency.
    """
    other_columns = columns_except(texts, "keys")
    postings = texts.select(*other_columns, explode("keys").alias("key"))
    buckets = postings.groupBy("key").agg(
        count("*").alias("n"), F.min("node").alias("anchor")
    )
    shared_keys = (
        lookup_join(postings, buckets.filter("n > 1"), ["key"])
        .groupBy(other_columns)
        .agg(
            count("*").alias("shared"),
            sort_array(collect_list(struct("n", "anchor")))["anchor"].alias("anchors"),
            *extra_aggs,
        )
    )
    prefix_length = (col("shared") - min_shared + 1).cast("int")
    return shared_keys.filter(prefix_length > 0).withColumn(
        "anchors", F.slice("anchors", 1, prefix_length)
    )
