"""Model each rating as the global mean plus a movie bias and a user bias.

Movie and user biases are estimated alternately, with damping that shrinks estimates based on few
ratings towards zero. Both sets grow with the data, so they are kept as DataFrames throughout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from martwright.functions.sql import Sql, literal, all_not_null
from martwright.operators.frames import aggregate
from martwright.operators.joins import lookup_join
from martwright.session import materialize
from martwright.sources.archive import get_load_times, filter_by_load_time

LOWEST_RATING, HIGHEST_RATING = 0.5, 5.0

# Iteration count and damping: conservative for published ratings, lower for prediction.
PUBLISHED_FIT_PARAMS = {"sweeps": 10, "damping": 10}
PREDICTIVE_FIT_PARAMS = {"sweeps": 2, "damping": 3}

MAX_BROADCAST_BIASES = 1_000_000
ITERATIONS_PER_PLAN = 3

USER_MOVIE_KEY = ["user_id", "movie_id"]


def rating_pairs(ratings: DataFrame) -> DataFrame:
    """Count (``ratings``) and sum (``stars``) the in-range ratings per non-null user and movie."""
    is_valid = f"{all_not_null(USER_MOVIE_KEY)} AND rating >= {LOWEST_RATING} AND rating <= {HIGHEST_RATING}"
    return aggregate(
        ratings.filter(is_valid),
        USER_MOVIE_KEY,
        "count(*) AS ratings",
        "sum(rating) AS stars",
    )


def clamp_rating(rating: Sql) -> Sql:
    """Return a SQL expression that clamps ``rating`` to the rating scale."""
    return f"least(greatest({rating}, {LOWEST_RATING}), {HIGHEST_RATING})"


@dataclass(frozen=True)
class BiasModel:
    """A fitted bias model, with ``movie_bias`` in ``movies`` and ``user_bias`` in ``users``.

    Both DataFrames also hold the rating count (``ratings``) and sum (``stars``) per key.
    """

    mean: float
    movies: DataFrame
    users: DataFrame

    @classmethod
    def fit(cls, pairs: DataFrame, sweeps: int, damping: float) -> BiasModel:
        """Fit movie biases, then user biases, for ``sweeps`` iterations on materialized `rating_pairs`.

        Each side's biases are broadcast if they are small enough. Otherwise the pairs are shuffled
        on that side's key once per query plan, and every iteration in the plan reuses the shuffle.
        """
        count_exprs = [
            f"approx_count_distinct({side}_id) AS {side}" for side in ("user", "movie")
        ]
        stats = pairs.selectExpr(
            "sum(stars) / sum(ratings) AS mean", *count_exprs
        ).first()
        mean = (
            (LOWEST_RATING + HIGHEST_RATING) / 2 if stats.mean is None else stats.mean
        )

        def estimate_biases(df: DataFrame, side: str, other_bias: Sql) -> DataFrame:
            residual_sum = f"sum(stars - ratings * ({literal(mean)} + {other_bias}))"
            return aggregate(
                df,
                [f"{side}_id"],
                "sum(ratings) AS ratings",
                "sum(stars) AS stars",
                f"{residual_sum} / (sum(ratings) + {damping}) AS {side}_bias",
            )

        def update_biases(side: str, other_side: str, biases: DataFrame) -> DataFrame:
            join_hint = (
                "broadcast"
                if stats[other_side] <= MAX_BROADCAST_BIASES
                else "shuffle_hash"
            )
            fixed_biases = biases.selectExpr(
                f"{other_side}_id", f"{other_side}_bias"
            ).hint(join_hint)
            return estimate_biases(
                lookup_join(pairs, fixed_biases, [f"{other_side}_id"]),
                side,
                f"{other_side}_bias",
            )

        movie_biases = estimate_biases(pairs, "movie", other_bias="0")
        for remaining in reversed(range(sweeps - 1)):
            movie_biases = update_biases(
                "movie", "user", update_biases("user", "movie", movie_biases)
            )
            if remaining % ITERATIONS_PER_PLAN == 0:
                movie_biases = materialize(movie_biases, "movie-biases")
        return cls(mean, movie_biases, update_biases("user", "movie", movie_biases))

    def expect(self, pairs: DataFrame) -> DataFrame:
        """Add each pair's biases and ``expected`` rating. Unseen users and movies add zero bias."""
        movies, users = (
            df.drop("ratings", "stars") for df in (self.movies, self.users)
        )
        with_biases = lookup_join(
            lookup_join(pairs, movies, ["movie_id"], "left"), users, ["user_id"], "left"
        )
        expected_expr = (
            f"{literal(self.mean)} + zeroifnull(movie_bias) + zeroifnull(user_bias)"
        )
        return with_biases.selectExpr("*", f"{expected_expr} AS expected")


def compute_adjusted_ratings(ratings: DataFrame) -> DataFrame:
    """Compute each movie's raw average rating and its bias-adjusted rating for an average user."""
    model = BiasModel.fit(
        materialize(rating_pairs(ratings), "rating-pairs"), **PUBLISHED_FIT_PARAMS
    )
    return model.movies.selectExpr(
        "movie_id",
        "ratings AS total_ratings",
        "stars / ratings AS average_rating",
        f"{literal(model.mean)} + movie_bias AS adjusted_rating",
    )


def predict_last_load(ratings: DataFrame) -> DataFrame:
    """Train on earlier loads and return the mean and predicted rating per pair in the latest load."""
    last_load_time = get_load_times(ratings)[-1]
    training_pairs = rating_pairs(
        ratings.filter(f"loaded_at < {literal(last_load_time)}")
    )
    model = BiasModel.fit(
        materialize(training_pairs, "rating-pairs"), **PREDICTIVE_FIT_PARAMS
    )
    return model.expect(
        rating_pairs(filter_by_load_time(ratings, last_load_time))
    ).selectExpr(
        *USER_MOVIE_KEY,
        "stars / ratings AS actual_rating",
        f"{clamp_rating('expected')} AS predicted_rating",
    )
