"""Minimum covariance determinant (MCD) estimation for many groups of any size.

The estimate is the mean and covariance of the fixed fraction of a group's vectors whose covariance
has the smallest determinant, which makes it robust to outliers. The algorithm follows FAST-MCD
(Rousseeuw and Van Driessen). Random initial estimates are refined within bounded shards of each
group. Concentration steps (C-steps) over all rows then refit on the fraction nearest the estimate.

Each step is a single aggregation of moments by group and distance bin, so no group is ever sorted
or collected. Ridge regularization keeps the covariance invertible when a feature is nearly constant.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    first,
    floor,
    log2,
    pmod,
    struct,
    xxhash64,
)

from martwright.operators.joins import lookup_join
from martwright.session import materialize

_NUM_STARTS = 8
_SHARD_STEPS = 6
_BINS_PER_DOUBLING = 8
_REWEIGHTING_QUANTILE = 0.975
_ESTIMATE_SCHEMA = "stratum string, center array<double>, whitening array<double>, log_determinant double"


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF with ``dof`` degrees of freedom using its power series."""
    x, shape = value / 2, dof / 2
    log_terms = (
        (shape + n) * math.log(x) - x - math.lgamma(shape + n + 1) for n in range(300)
    )
    return math.fsum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert `chi_square_cdf` by bisection."""
    low, high = 0.0, 300.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


@dataclass(frozen=True)
class RobustCovariance:
    """MCD estimator for rows with a string ``stratum`` and a ``vector``, both non-null.

    Attributes:
        ridge: Per-dimension standard deviations whose squares are added to the covariance diagonal.
        support: The fraction of each stratum used for the raw estimate.
        shard_rows: The approximate number of distinct vectors per shard during initialization.
        max_steps: The maximum number of C-steps over all rows. Iteration stops early once no log
            determinant changes by more than ``tolerance``.
    """

    ridge: Sequence[float]
    support: float = 0.75
    shard_rows: int = 200
    max_steps: int = 10
    tolerance: float = 0.05

    def fit(self, rows: DataFrame) -> DataFrame:
        """Return the reweighted estimate for each ``stratum``, for use with `with_distances`.

        ``rows`` is scanned once per step, so it should be materialized first.
        """
        estimates = materialize(self._best_starts(rows), "mcd-starts")
        for _ in range(self.max_steps):
            estimates = materialize(
                self._step(rows, estimates, reweigh=False), "mcd-step"
            )
            if estimates.filter(F.abs("change") > self.tolerance).isEmpty():
                break
        return materialize(
            self._step(rows, estimates, reweigh=True).drop("change"), "mcd"
        )

    def with_distances(self, rows: DataFrame, estimates: DataFrame) -> DataFrame:
        """Join the estimates and add the squared Mahalanobis ``distance`` (null if unmatched)."""
        n_dims = len(self.ridge)
        centered = [f"(vector[{i}] - center[{i}])" for i in range(n_dims)]
        whitened = (
            " + ".join(
                f"whitening[{i * n_dims + j}] * {centered[j]}" for j in range(i + 1)
            )
            for i in range(n_dims)
        )
        distance = expr(" + ".join(f"power({x}, 2)" for x in whitened))
        return lookup_join(rows, estimates, ["stratum"], "left").withColumn(
            "distance", distance
        )

    @cached_property
    def _pairs(self) -> list[tuple[int, int]]:
        return list(combinations_with_replacement(range(len(self.ridge)), 2))

    def _inflation(self, fraction: float) -> float:
        """Return the consistency correction: the factor by which the central ``fraction`` of a
        normal distribution underestimates its covariance."""
        n_dims = len(self.ridge)
        return fraction / chi_square_cdf(
            chi_square_quantile(fraction, n_dims), n_dims + 2
        )

    def _estimate(
        self, center: np.ndarray, covariance: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the center, whitening matrix and log determinant for one estimate or a batch."""
        chol = np.linalg.cholesky(covariance + np.diag(np.square(self.ridge)))
        return (
            center,
            np.linalg.inv(chol),
            2 * np.log(chol.diagonal(0, -2, -1)).sum(axis=-1),
        )

    def _best_starts(self, rows: DataFrame) -> DataFrame:
        correction = self._inflation(self.support)

        def fit_shard(shard: pa.Table) -> pa.Table:
            vectors = (
                shard["vector"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(shard), -1)
            )
            order = np.lexsort(vectors.T)
            best = self._search(
                vectors[order], shard["count"].to_numpy()[order], correction
            )
            return _estimate_row(shard, *best)

        shard_counts = rows.groupBy("stratum").agg(
            ceil(count("*") / self.shard_rows).alias("shards")
        )
        sharded = lookup_join(
            rows.groupBy("stratum", "vector").count(), shard_counts, ["stratum"]
        )
        sharded = sharded.withColumn("shard", pmod(xxhash64("vector"), "shards"))
        candidates = sharded.groupBy("stratum", "shard").applyInArrow(
            fit_shard, _ESTIMATE_SCHEMA
        )
        best = F.min(struct("log_determinant", "center", "whitening"))
        return (
            candidates.groupBy("stratum")
            .agg(best.alias("best"))
            .select("stratum", "best.*")
        )

    def _search(
        self, vectors: np.ndarray, counts: np.ndarray, correction: float
    ) -> list:
        """Run C-steps from several small random subsets at once and return the best estimate."""
        permutations = (
            np.random.default_rng(0).random((_NUM_STARTS, len(vectors))).argsort(axis=1)
        )
        weights = (permutations <= len(self.ridge)).astype(float)
        for _ in range(_SHARD_STEPS):
            weights /= weights.sum(axis=1, keepdims=True)
            centers = weights @ vectors
            centered = vectors - centers[:, None]
            covariances = (centered * weights[..., None]).swapaxes(1, 2) @ centered
            estimates = self._estimate(centers, covariances * correction)
            order = (
                np.square(centered @ estimates[1].swapaxes(1, 2))
                .sum(axis=2)
                .argsort(axis=1)
            )
            np.put_along_axis(
                weights, order, _nearest(counts[order], self.support), axis=1
            )
        return [component[estimates[2].argmin()] for component in estimates]

    def _step(self, rows: DataFrame, estimates: DataFrame, reweigh: bool) -> DataFrame:
        """Refit on the nearest ``support`` fraction of rows, or on all inliers if ``reweigh``."""
        n_dims = len(self.ridge)
        support = 1.0 if reweigh else self.support
        correction = self._inflation(_REWEIGHTING_QUANTILE if reweigh else support)
        terms = ["1d", *(f"vector[{i}]" for i in range(n_dims))]
        terms += [f"vector[{i}] * vector[{j}]" for i, j in self._pairs]

        def fit_from_moments(bins: pa.Table) -> pa.Table:
            moments = np.array(bins.sort_by("bin")["moments"].to_pylist())
            support_counts = _nearest(moments[:, 0], support)
            means = support_counts / moments[:, 0] @ moments / support_counts.sum()
            center = means[1 : n_dims + 1]
            products = np.zeros((n_dims, n_dims))
            products[np.triu_indices(n_dims)] = products.T[np.triu_indices(n_dims)] = (
                means[n_dims + 1 :]
            )
            estimate = self._estimate(
                center, (products - np.outer(center, center)) * correction
            )
            return _estimate_row(
                bins, *estimate, change=estimate[2] - bins["before"][0].as_py()
            )

        scored = self.with_distances(rows, estimates)
        if reweigh:
            scored = scored.filter(
                col("distance") <= chi_square_quantile(_REWEIGHTING_QUANTILE, n_dims)
            )
        binned = scored.groupBy(
            "stratum",
            floor(log2(col("distance") + 1e-3) * _BINS_PER_DOUBLING).alias("bin"),
        ).agg(
            expr(f"array({', '.join(f'sum({term})' for term in terms)})").alias(
                "moments"
            ),
            first("log_determinant").alias("before"),
        )
        return binned.groupBy("stratum").applyInArrow(
            fit_from_moments, f"{_ESTIMATE_SCHEMA}, change double"
        )


def _nearest(counts: np.ndarray, fraction: float) -> np.ndarray:
    """Return the part of each count within the first ``fraction`` of the last-axis total."""
    target_count = fraction * counts.sum(axis=-1, keepdims=True)
    return np.clip(target_count - (counts.cumsum(axis=-1) - counts), 0, counts)


def _estimate_row(
    group: pa.Table,
    center: np.ndarray,
    whitening: np.ndarray,
    log_determinant: float,
    **extra_columns,
) -> pa.Table:
    values = {
        "center": center,
        "whitening": whitening.ravel(),
        "log_determinant": log_determinant,
    }
    columns = {name: [value] for name, value in (values | extra_columns).items()}
    return pa.table({"stratum": group["stratum"][:1], **columns})
