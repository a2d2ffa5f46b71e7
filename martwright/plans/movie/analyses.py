"""Analytical queries on the movie warehouse.

Ratings are pre-aggregated by movie before any join to avoid skew: even a movie with a third of all
ratings is a single row by the time it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, desc

from martwright.operators.frames import aggregate
from martwright.operators.joins import broadcast_if_small, lookup_join
from martwright.operators.metrics import top_k

TOP_N = 20
MIN_RATINGS = 100

# Relevance scores have four decimal places.
_SCORE_SCALE_FACTOR = 10_000


def get_top_rated_movies(
    ratings: DataFrame, movies: DataFrame, count_threshold: int = MIN_RATINGS
) -> DataFrame:
    """Return the top-rated movies among those with more than ``count_threshold`` ratings."""
    eligible_movies = aggregate(
        ratings,
        ["movie_id"],
        "avg(rating) AS average_rating",
        "count(*) AS total_ratings",
    ).filter(f"total_ratings > {count_threshold}")
    return top_k(
        lookup_join(
            movies.select("movie_id", "movie_title"), eligible_movies, ["movie_id"]
        ),
        TOP_N,
        desc("average_rating"),
        asc("movie_id"),
        asc_nulls_last("movie_title"),
    )


def compute_genre_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the average of all ratings and the number of rated movies for each genre."""
    movie_totals = aggregate(
        ratings, ["movie_id"], "sum(rating) AS stars", "count(*) AS ratings"
    )
    return aggregate(
        lookup_join(movies, movie_totals, ["movie_id"]).selectExpr(
            "*", "explode(genre_array) AS genre"
        ),
        ["genre"],
        "sum(stars) / sum(ratings) AS average_rating",
        "count(DISTINCT movie_id) AS total_movies",
    )


def compute_user_engagement(ratings: DataFrame) -> DataFrame:
    """Return the top users by rating count, with their average rating."""
    user_stats = aggregate(
        ratings,
        ["user_id"],
        "count(*) AS number_of_ratings",
        "avg(rating) AS average_rating_given",
    )
    return top_k(
        user_stats, TOP_N, desc("number_of_ratings"), asc_nulls_last("user_id")
    )


def count_releases_by_year(releases: DataFrame) -> DataFrame:
    """Count the movies released each year."""
    year_expr = "year(release_date) AS release_year"
    return aggregate(
        releases, [year_expr], "count(DISTINCT movie_id) AS movies_released"
    )


def compute_tag_relevance(scores: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the top tag names by average relevance, with the number of movies scored for each."""
    # Scale to whole numbers so sums are exact in any order and floating-point error can't break ties.
    tag_stats = aggregate(
        lookup_join(scores, broadcast_if_small(tags), ["tag_id"]),
        ["tag_name"],
        f"avg(rint(relevance_score * {_SCORE_SCALE_FACTOR})) / {_SCORE_SCALE_FACTOR} AS avg_relevance",
        "count(DISTINCT movie_id) AS movies_tagged",
    )
    return top_k(tag_stats, TOP_N, desc("avg_relevance"), asc_nulls_last("tag_name"))
