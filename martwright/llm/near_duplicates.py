"""Cluster exact and near duplicates with Order MinHash, without materializing candidate pairs.

1. Compute a sketch for each text and remove exact duplicates with an aggregation.
2. Build candidate groups from texts connected by shared sketches; see `candidate_groups`.
3. Partition each group into blocks of bounded size and replicate its representative (the most
   typical text) to every block. A task verifies a block's candidates by banded alignment and emits
   only spanning edges. This resolves small groups, and handles large numbers of near duplicates of
   one text in linear time.
4. A multi-block group may still have *unmatched* texts (the ``stray`` column), which aren't linked
   to the representative. Compare them with the rest of their group, block by block.
5. For large groups, step 4 would replicate the texts too many times. Use an exact bound to first
   split them into subgroups that could still be missing an edge, then run steps 3 and 4 on those.
   This breaks up long candidate chains and groups that share only boilerplate.
6. The clusters are the connected components of all edges, regardless of block or group size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    least,
    lit,
    max_by,
    md5,
    octet_length,
    pmod,
    sequence,
    unhex,
    when,
    xxhash64,
)

from martwright.llm.batches import column, chunked_udf, as_utf8_text
from martwright.llm.candidate_groups import (
    group_by_shingle,
    group_by_sketch,
    filter_by_length,
)
from martwright.llm.components import connected_components
from martwright.llm.order_minhash import (
    ComparisonBlock,
    OrderMinHash,
    hash_shingle_occurrences,
)
from martwright.operators.frames import union_all
from martwright.operators.joins import lookup_join, prefilter_by_broadcast
from martwright.session import materialize

BLOCK_BYTES = 4 * 2**20

# Added to each text's byte size to give its weight. This also caps the number of texts per block.
_TEXT_OVERHEAD_BYTES = 3 * 2**10

# Within-block comparison uses smaller blocks. Across blocks, that would cost extra text replication.
_SINGLE_BLOCK_FRACTION = 1 / 8

# A group is large if cross-block comparison could probe each text more than this many times.
_MAX_PROBES = 4

_COMPARISON_SCHEMA = "stray boolean, length long, keys array<long>"


def cluster_near_duplicates(
    docs: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each input row's integer ``doc_id`` and ``class_id``, the minimum id in its cluster.

    A cluster contains documents that are transitively connected as near duplicates. Null, empty
    and blank texts are duplicates of each other, and texts are never truncated. Rows that share an
    id count as one document, even if their texts differ. Rows with a null id are not compared and
    get a null ``class_id``. Other columns are ignored, and empty input gives empty output.
    """
    duplicates = _find_duplicate_roots(
        docs, minhash, id_column, text_column, block_bytes
    )
    ids = docs.select(column(id_column).cast("long").alias("node"))
    return lookup_join(ids, duplicates, ["node"], "left").select(
        col("node").alias("doc_id"), coalesce("root", "node").alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep one unchanged row with the minimum id per cluster; see `cluster_near_duplicates`.

    All rows with a null id are kept.
    """
    duplicates = _find_duplicate_roots(
        docs, minhash, id_column, text_column, block_bytes
    )
    duplicates = duplicates.select(col("node").alias(id_column))
    has_id = column(id_column).isNotNull()
    deduplicated = (
        docs.filter(has_id)
        .dropDuplicates([id_column])
        .join(duplicates, id_column, "left_anti")
    )
    return docs.filter(~has_id).unionByName(deduplicated)


def _find_duplicate_roots(
    docs: DataFrame,
    minhash: OrderMinHash,
    id_column: str,
    text_column: str,
    block_bytes: int,
) -> DataFrame:
    """Map each id (``node``) to its cluster's minimum id (``root``), omitting the roots themselves."""
    texts = docs.select(
        column(id_column).cast("long").alias("node"),
        as_utf8_text(text_column).alias("text"),
    ).filter("node IS NOT NULL")

    def sketch(batch: pa.Array) -> list[np.ndarray]:
        return [
            minhash.sketch(hash_shingle_occurrences(shingles))
            for shingles in minhash.shingles(batch)
        ]

    sketched = texts.select(
        "node",
        unhex(md5("text")).alias("digest"),
        (octet_length("text").cast("long") + _TEXT_OVERHEAD_BYTES).alias("weight"),
        chunked_udf(sketch, "array<long>")("text").alias("sketches"),
    )
    sketched = materialize(sketched, "sketches")
    unique_texts = sketched.groupBy("digest").agg(
        F.min("node").alias("root"),
        first("weight").alias("weight"),
        first("sketches").alias("sketches"),
    )
    exact_edges = lookup_join(
        sketched.select("node", "digest"),
        unique_texts.select("digest", "root"),
        ["digest"],
    )

    members = group_by_sketch(unique_texts.withColumnRenamed("root", "node"), minhash)
    first_pass = _compare_within_blocks(texts, members, minhash, block_bytes)
    multi_block = first_pass.filter("text IS NOT NULL")
    is_large = col("blocks") * _SINGLE_BLOCK_FRACTION > _MAX_PROBES
    edges = [exact_edges, first_pass]
    pending = [multi_block.filter(~is_large)]

    groups_to_split = (
        multi_block.filter(is_large & col("stray")).select("group").distinct()
    )
    if not groups_to_split.isEmpty():
        members = group_by_shingle(
            lookup_join(multi_block, groups_to_split, ["group"]), minhash
        )
        texts = multi_block.filter(is_large).select("node", "text")
        second_pass = _compare_within_blocks(texts, members, minhash, block_bytes)
        edges.append(second_pass)
        pending.append(filter_by_length(second_pass.filter("text IS NOT NULL")))

    members = union_all(
        df.select("group", "node", "root", "weight", "stray", "text") for df in pending
    )
    edges.append(_compare_across_blocks(members, minhash, block_bytes))
    return connected_components(union_all(df.select("node", "root") for df in edges))


def _block_id(count_column: str) -> Column:
    return pmod(xxhash64("node"), col(count_column))


def _all_block_ids(count_column: str) -> Column:
    return sequence(lit(0), col(count_column) - 1)


def _block_count(weight: Column, block_bytes: float) -> Column:
    return least(ceil(F.sum(weight) / block_bytes), count(weight))


def _compare_within_blocks(
    texts: DataFrame, members: DataFrame, minhash: OrderMinHash, block_bytes: int
) -> DataFrame:
    """Return the members of multi-root groups with their updated ``root`` and the columns that
    `group_by_shingle` needs. ``text`` and ``keys`` are null for groups resolved in one block.
    """
    groups = members.groupBy("group").agg(
        _block_count(col("weight"), block_bytes * _SINGLE_BLOCK_FRACTION).alias(
            "blocks"
        ),
        max_by("node", "typicality").alias("typical"),
        (F.min("root") < F.max("root")).alias("divided"),
    )
    members = lookup_join(members, groups.filter("divided"), ["group"])
    members = materialize(
        members.drop("divided", "stray", "length"), "candidate-groups"
    )
    block_ids = when(col("node") == col("typical"), _all_block_ids("blocks"))
    block_ids = explode(block_ids.otherwise(array(_block_id("blocks"))))
    candidates = lookup_join(
        prefilter_by_broadcast(texts, members.select("node")), members, ["node"]
    ).distinct()
    schema = f"{candidates.schema.toNullable().toDDL()}, {_COMPARISON_SCHEMA}"
    candidates = candidates.withColumn("block", block_ids).groupBy("group", "block")
    return materialize(
        candidates.applyInArrow(lambda x: _link_all(minhash, x), schema),
        "compared-texts",
    )


def _compare_across_blocks(
    members: DataFrame, minhash: OrderMinHash, block_bytes: int
) -> DataFrame:
    """Return edges from unmatched texts to their near duplicates anywhere in the same group."""
    weight = col("weight")
    groups = members.groupBy("group").agg(
        _block_count(when(col("stray"), weight), block_bytes).alias("rows"),
        _block_count(weight, block_bytes).alias("columns"),
    )
    members = lookup_join(
        members, materialize(groups.filter("rows > 0"), "open-groups"), ["group"]
    )
    probes = members.filter("stray").withColumns(
        {"row": _block_id("rows"), "asks": lit(True)}
    )
    probes = probes.withColumn("column", explode(_all_block_ids("columns")))
    targets = members.withColumns({"column": _block_id("columns"), "asks": lit(False)})
    targets = targets.withColumn("row", explode(_all_block_ids("rows")))
    block_pairs = probes.unionByName(targets).groupBy("group", "row", "column")
    edges = block_pairs.applyInArrow(
        lambda table: _link_unmatched(minhash, table), "node long, root long"
    )
    return materialize(edges, "stray-links")


def _link_all(minhash: OrderMinHash, table: pa.Table) -> pa.Table:
    nodes = table["node"].to_numpy()
    representative = table["typical"][0].as_py()
    block = ComparisonBlock(
        minhash, table["text"].combine_chunks(), table["root"].to_numpy()
    )
    for text_idx in range(1, len(nodes)):
        block.link(text_idx, np.arange(text_idx))
    unmatched = ~np.isin(block.classes, block.classes[nodes == representative])
    result = {name: table[name] for name in table.column_names if name != "block"}
    result |= {
        "root": np.where(unmatched, block.classes, representative),
        "stray": unmatched,
        "length": block.lengths,
    }
    if table["blocks"][0].as_py() > 1:
        result["keys"] = block.shingles_outside(nodes == representative)
    else:
        result["keys"] = pa.nulls(len(nodes), pa.list_(pa.int64()))
        result["text"] = pa.nulls(len(nodes), table["text"].type)
    return pa.table(result).filter(
        (nodes != representative) | (table["block"].to_numpy() == 0)
    )


def _link_unmatched(minhash: OrderMinHash, table: pa.Table) -> pa.Table:
    nodes, roots, unmatched, is_probe = (
        table[x].to_numpy() for x in ("node", "root", "stray", "asks")
    )
    block = ComparisonBlock(minhash, table["text"].combine_chunks(), roots)
    for text_idx in np.flatnonzero(is_probe):
        block.link(
            text_idx,
            np.flatnonzero(~is_probe & (~unmatched | (nodes < nodes[text_idx]))),
        )
    merged = block.classes != roots
    return pa.table({"node": roots[merged], "root": block.classes[merged]})
