"""Flag documents that are too short, too repetitive, or outliers within their stratum.

Each document is represented as a vector of transformed statistics and stratified by language and
source. A robust center and covariance are estimated per stratum (see `mcd`), so a typical code
forum post isn't flagged for differing from news articles. Only the statistics are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    sqrt,
    to_json,
    when,
    zeroifnull,
)

from martwright.llm.batches import column, chunked_udf, as_utf8_text
from martwright.llm.mcd import RobustCovariance, chi_square_quantile
from martwright.llm.text_statistics import COUNT_NAMES, text_counts
from martwright.operators.joins import lookup_join
from martwright.session import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_STRATUM_ROWS = 40
OUTLIER_QUANTILE = 0.9999

# Maps each statistic to its ridge term: the spread tolerated even in a stratum with no variance.
# Square roots stabilize the variance across small and large proportions.
STATISTICS = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_digits / word_chars)": 0.10,
    "sqrt(n_punctuation / word_chars)": 0.04,
    "sqrt(n_dup_lines / n_lines)": 0.12,
    "sqrt(n_repeat_words / n_words)": 0.15,
    "sqrt(n_echoes / n_words)": 0.08,
}


def score_quality(
    docs: DataFrame,
    group_columns: Sequence[str] = ("lang", "source"),
    id_column: str = "doc_id",
    text_column: str = "text",
    outlier_quantile: float = OUTLIER_QUANTILE,
    min_stratum_rows: int = MIN_STRATUM_ROWS,
) -> DataFrame:
    """Return each input row's ``doc_id``, `text_counts`, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` flags texts with fewer than 20 words or over 30% repeated words. Other texts are
    kept unless their Mahalanobis ``distance`` exceeds the ``outlier_quantile`` expected for normally
    distributed data. Groups with fewer than ``min_stratum_rows`` such texts are pooled by dropping
    ``group_columns`` from last to first. If the final pool is still too small, its texts are kept.

    Null and empty texts have no words and fail, and texts are never truncated. Null is a valid
    group value. Rows with null or duplicate ids are counted and scored individually. Other columns
    are ignored, and empty input gives empty output.
    """
    counts_udf = chunked_udf(
        text_counts, f"struct<{', '.join(f'{x}: long' for x in COUNT_NAMES)}>"
    )
    stats = docs.select(
        column(id_column).alias("doc_id"),
        array(lit(""), *(column(name).cast("string") for name in group_columns)).alias(
            "group"
        ),
        counts_udf(as_utf8_text(text_column)).alias("counts"),
    )
    failure_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    stats = materialize(stats.select("doc_id", "group", "counts.*"), "text-counts")
    stats = stats.withColumn("base_failed", expr(failure_expr))

    valid_docs = _with_strata(
        stats.filter("NOT base_failed"), len(group_columns), min_stratum_rows
    )
    valid_docs = valid_docs.withColumn("vector", array(*map(expr, STATISTICS)))
    estimator = RobustCovariance(tuple(STATISTICS.values()))
    estimates = estimator.fit(
        valid_docs.filter("stratum IS NOT NULL").select("stratum", "vector")
    )
    scored = estimator.with_distances(valid_docs, estimates)
    scored = scored.unionByName(stats.filter("base_failed"), allowMissingColumns=True)

    is_inlier = zeroifnull("distance") <= chi_square_quantile(
        outlier_quantile, len(STATISTICS)
    )
    return scored.select(
        "doc_id",
        *COUNT_NAMES,
        "base_failed",
        sqrt("distance").alias("distance"),
        (~col("base_failed") & is_inlier).alias("kept"),
    )


def _with_strata(df: DataFrame, depth: int, min_rows: int) -> DataFrame:
    """Add ``stratum``, the longest ``group`` prefix shared by at least ``min_rows`` unassigned rows."""

    def group_prefix(length: int) -> Column:
        return to_json(F.slice("group", 1, length + 1))

    groups = df.groupBy("group").count()
    groups = groups.withColumn(
        "stratum", when(col("count") >= min_rows, group_prefix(depth))
    )
    for length in reversed(range(depth)):
        groups = materialize(
            groups.withColumn("pool", group_prefix(length)), "quality-groups"
        )
        pools = (
            groups.filter("stratum IS NULL")
            .groupBy("pool")
            .agg(F.sum("count").alias("pooled"))
        )
        stratum = coalesce("stratum", when(col("pooled") >= min_rows, col("pool")))
        groups = lookup_join(groups, pools, ["pool"], "left")
        groups = groups.select("group", "count", stratum.alias("stratum"))
    return lookup_join(
        df, materialize(groups.drop("count"), "quality-strata"), ["group"]
    )
