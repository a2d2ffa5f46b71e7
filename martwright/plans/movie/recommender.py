"""Recommend movies from ratings and tag relevance, without scoring every user against every movie.

Movies are clustered into *themes* by their tag scores. A user's *affinity* for a theme is their
damped mean rating residual on its movies, floored at zero. A movie's score for a user is the
expected rating plus that affinity.

Top-N retrieval under this score is exact. Within a theme, the movie ranking is the same for all
users, and a movie with no affinity boost ranks below every movie with a higher bias. So a user's
top ``n`` unrated movies are among the top ``n`` unrated of the full catalog and of each theme with
positive affinity. Each of these ranked lists (a *chart*) only needs to be scanned to a depth of
``n`` plus the number of its movies the user has rated, so the cost is linear in users plus ratings.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json
from pyspark.sql.types import StructType

from martwright.functions.sql import literal, all_not_null
from martwright.operators.frames import aggregate
from martwright.operators.joins import lookup_join
from martwright.plans.movie.biases import (
    USER_MOVIE_KEY,
    PREDICTIVE_FIT_PARAMS,
    BiasModel,
    clamp_rating,
    rating_pairs,
)
from martwright.session import create_local_dataframe, materialize, run_concurrently

NUM_RECOMMENDATIONS = 10
NUM_THEMES = 8
AFFINITY_DAMPING = 3
CANDIDATES_PER_TASK = 1_000_000

_GLOBAL_CHART_ID = -1
_PAGE_PLACES = 16
_BIAS_DECIMAL_PLACES = 3

# Hash bucket that breaks score ties ahead of movie_id and distributes tied movies across tasks.
TIE_BREAK_BUCKET_EXPR = "pmod(xxhash64(movie_id), 64)"


def movie_profiles(scores: DataFrame) -> DataFrame:
    """Build a sparse ``features`` vector of relevance per scored movie, one dimension per tag."""
    scores = scores.filter(all_not_null(["movie_id", "tag_id"]))
    # Each centroid already holds one value per tag, so the tags fit in a single partition.
    index_expr = "row_number() OVER (ORDER BY tag_id) - 1 AS feature"
    tag_index = (
        scores.select("tag_id")
        .distinct()
        .selectExpr("*", index_expr, "count(*) OVER () AS size")
    )
    avg_scores = aggregate(
        scores, ["movie_id", "tag_id"], "avg(least(relevance_score, 1)) AS relevance"
    )
    movies = aggregate(
        lookup_join(avg_scores, tag_index, ["tag_id"]),
        ["movie_id", "size"],
        "sort_array(collect_list(struct(feature, relevance))) AS entries",
    )
    # Spark SQL can't cast to a vector, but it can parse the serialized form (type 0 is sparse).
    sparse_expr = "struct(0 AS type, size, entries.feature AS indices, entries.relevance AS values)"
    vector_json = expr(f"to_json(struct({sparse_expr} AS features))")
    vector = from_json(vector_json, StructType().add("features", VectorUDT()))[
        "features"
    ]
    return movies.select("movie_id", vector.alias("features"))


def cluster_movie_themes(scores: DataFrame, num_themes: int = NUM_THEMES) -> DataFrame:
    """Assign each scored movie a ``theme`` by k-means clustering on its tag relevance."""
    profiles = materialize(movie_profiles(scores), "movie-profiles")
    if profiles.isEmpty():
        return create_local_dataframe(
            scores.sparkSession, [], "movie_id bigint, theme int"
        )
    kmeans_model = KMeans(k=num_themes, maxIter=10, seed=1, predictionCol="theme").fit(
        profiles
    )
    return kmeans_model.transform(profiles).select("movie_id", "theme")


@dataclass(frozen=True)
class PreferenceModel:
    """A fitted model holding the training pairs, the biases and each movie's ``theme``."""

    pairs: DataFrame
    biases: BiasModel
    themes: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame, scores: DataFrame) -> PreferenceModel:
        """Learn biases from the ratings and themes from the tag scores."""

        def fit_biases() -> tuple[DataFrame, BiasModel]:
            pairs = materialize(rating_pairs(ratings), "rating-pairs")
            biases = BiasModel.fit(pairs, **PREDICTIVE_FIT_PARAMS)
            return pairs, replace(
                biases, users=materialize(biases.users, "user-biases")
            )

        (pairs, biases), themes = run_concurrently(
            ratings.sparkSession,
            [fit_biases, lambda: materialize(cluster_movie_themes(scores), "themes")],
        )
        return cls(pairs, biases, themes)

    def affinities(self) -> DataFrame:
        """Compute the ``affinity`` per user and theme, keeping only positive values."""
        affinity_expr = (
            f"sum(stars - ratings * expected) / (sum(ratings) + {AFFINITY_DAMPING})"
        )
        biases_with_themes = replace(
            self.biases, movies=self.biases.movies.join(self.themes, "movie_id")
        )
        predictions = biases_with_themes.expect(self.pairs).filter("theme IS NOT NULL")
        theme_affinities = aggregate(
            predictions, ["user_id", "theme"], f"{affinity_expr} AS affinity"
        )
        return theme_affinities.filter("affinity > 0")

    def catalog(self, movies: DataFrame) -> DataFrame:
        """Return one row per non-null movie ID, with its title, nullable ``theme`` and ``movie_bias``."""
        valid_movies = movies.filter("movie_id IS NOT NULL")
        bias_expr = (
            f"round(zeroifnull(movie_bias), {_BIAS_DECIMAL_PLACES}) AS movie_bias"
        )
        return (
            aggregate(valid_movies, ["movie_id"], "min(movie_title) AS movie_title")
            .join(self.themes, "movie_id", "left")
            .join(self.biases.movies, "movie_id", "left")
            .selectExpr("movie_id", "movie_title", "theme", bias_expr)
        )


def _explode_by_chart(rows: DataFrame) -> DataFrame:
    """Emit each row once for the global ``chart`` and once for its theme's chart, if any."""
    chart_expr = f"explode(array({_GLOBAL_CHART_ID}, theme)) AS chart"
    return rows.selectExpr("*", chart_expr).filter("chart IS NOT NULL")


def _rank_movies_by_chart(catalog: DataFrame) -> DataFrame:
    """Compute each movie's zero-based ``position`` in each of its charts.

    Movies are numbered within groups that share a bias and hash bucket (``lane``). Only the groups,
    whose count is bounded by the rating scale, are sorted in a single task per chart.
    """
    group_key = ["chart", "movie_bias", "lane"]
    entries = _explode_by_chart(catalog).selectExpr(
        "*", f"{TIE_BREAK_BUCKET_EXPR} AS lane"
    )
    offset_expr = (
        "sum(movies) OVER (PARTITION BY chart ORDER BY movie_bias DESC, lane) - movies"
    )
    offsets = aggregate(entries, group_key, "count(*) AS movies").selectExpr(
        *group_key, f"{offset_expr} AS ahead"
    )
    local_rank_expr = (
        "row_number() OVER (PARTITION BY chart, movie_bias, lane ORDER BY movie_id) - 1"
    )
    return entries.join(offsets, group_key).selectExpr(
        "chart", f"ahead + {local_rank_expr} AS position", "movie_id", "movie_bias"
    )


def _estimate_num_partitions(ratings: DataFrame, n: int) -> int:
    """Estimate the partitions needed to limit each task to about `CANDIDATES_PER_TASK` candidates.

    Spark sizes tasks by input bytes, which doesn't account for the fan-out from a user's few rows
    to many candidates.
    """
    num_ratings, num_users = ratings.selectExpr(
        "count(*)", "approx_count_distinct(user_id)"
    ).first()
    # Each rating adds one exclusion row and extends the scan depth of two charts by one.
    num_candidates = 3 * num_ratings + num_users * n * (NUM_THEMES + 1)
    default_parallelism = ratings.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(num_candidates / CANDIDATES_PER_TASK), default_parallelism)


def recommend(
    model: PreferenceModel,
    ratings: DataFrame,
    movies: DataFrame,
    n: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return the top ``n`` movies per user in ``ratings``, excluding any they have a row for."""
    catalog = materialize(model.catalog(movies), "catalog")
    num_partitions = _estimate_num_partitions(ratings, n)
    rated_pairs = ratings.filter("user_id IS NOT NULL").selectExpr(*USER_MOVIE_KEY)
    seen = rated_pairs.repartition(num_partitions, *USER_MOVIE_KEY).distinct()

    seen_by_chart = _explode_by_chart(
        lookup_join(seen, model.themes, ["movie_id"], "left")
    )
    seen_by_chart = seen_by_chart.repartition(num_partitions, "user_id", "chart")
    pages_to_scan = (
        aggregate(
            seen_by_chart, ["user_id", "chart"], f"count(movie_id) + {n - 1} AS deepest"
        )
        .join(
            model.affinities().withColumnRenamed("theme", "chart"),
            ["user_id", "chart"],
            "left",
        )
        .filter(f"chart = {_GLOBAL_CHART_ID} OR affinity IS NOT NULL")
        .selectExpr("*", f"explode(sequence(0, deepest DIV {_PAGE_PLACES})) AS page")
    )
    ranked_movies = _rank_movies_by_chart(catalog).selectExpr(
        "*", f"position DIV {_PAGE_PLACES} AS page"
    )
    candidates = lookup_join(pages_to_scan, ranked_movies, ["chart", "page"]).filter(
        "position <= deepest"
    )
    candidates = candidates.selectExpr(
        *USER_MOVIE_KEY, "movie_bias + zeroifnull(affinity) AS appeal"
    )

    # A null appeal marks a seen movie, so deduplication, exclusion and ranking share one shuffle.
    by_user = candidates.unionByName(seen, allowMissingColumns=True).repartition(
        num_partitions, "user_id"
    )
    deduplicated = aggregate(
        by_user, USER_MOVIE_KEY, "max(appeal) AS appeal", "any(appeal IS NULL) AS seen"
    )
    rank_expr = f"row_number() OVER (PARTITION BY user_id ORDER BY appeal DESC, {TIE_BREAK_BUCKET_EXPR}, movie_id)"
    top_n = (
        deduplicated.filter("NOT seen")
        .selectExpr(*USER_MOVIE_KEY, "appeal", f"{rank_expr} AS place")
        .filter(f"place <= {n}")
        .join(model.biases.users.hint("merge"), "user_id", "left")
    )
    prediction_expr = clamp_rating(
        f"{literal(model.biases.mean)} + zeroifnull(user_bias) + appeal"
    )
    return lookup_join(top_n, catalog.hint("shuffle_hash"), ["movie_id"]).selectExpr(
        "user_id",
        "place",
        "movie_id",
        "movie_title",
        f"{prediction_expr} AS predicted_rating",
    )
