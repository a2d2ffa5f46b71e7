"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count

from martwright.operators.joins import lookup_join
from martwright.session import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two non-null integer columns. In each iteration, every task contracts a
    random partition of the edges into stars, regardless of node degree. If that doesn't converge,
    the large-star and small-star steps of Kiveris et al. merge the stars across partitions.
    """
    edges = edges.toDF("node", "root").filter("node != root")
    while True:
        edges = materialize(edges, "links")
        num_partitions = max(math.ceil(edges.count() / links_per_task), 1)
        stars = edges.repartition(num_partitions).mapInArrow(
            _contract_partition, "node long, root long"
        )
        stars = materialize(stars, "stars")
        if num_partitions == 1 or _are_disjoint(stars):
            return stars
        edges = _small_star(_large_star(stars))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [np.stack([batch[0].to_numpy(), batch[1].to_numpy()]) for batch in batches]
    nodes, edges = np.unique(
        np.hstack([np.zeros((2, 0), np.int64), *edges]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_leaf = roots != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _are_disjoint(stars: DataFrame) -> bool:
    """Return whether every leaf has exactly one edge."""
    endpoints = stars.selectExpr("stack(2, node, true, root, false) AS (node, leaf)")
    degrees = endpoints.groupBy("node").agg(
        bool_or("leaf").alias("leaf"), count("*").alias("n")
    )
    return degrees.filter("leaf AND n > 1").isEmpty()


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_roots, ["root"], "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _min_root_per_node(edges), ["node"])
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()
