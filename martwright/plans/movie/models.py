"""Movie warehouse models, from staging to the mart, and their data quality checks."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from martwright.functions.numbers import is_finite
from martwright.functions.text import split_on, title_case
from martwright.functions.times import from_epoch
from martwright.operators.frames import with_scalar_subquery
from martwright.operators.incremental import HighWaterMark
from martwright.operators.joins import (
    broadcast_if_small,
    left_join_children,
    lookup_join,
)
from martwright.operators.quality import Check, ModelChecks
from martwright.sources.archive import Archive, Source, filter_loaded_as_of

RATINGS = Source("movie_ratings")
TAGS = Source("movie_tags")
SCORES = Source("movie_genome_scores")
RELEASE_SCHEMA = "movie_id bigint, release_date date"
RATINGS_HIGH_WATER_MARK = HighWaterMark("rating_timestamp")

_SNAKE_CASE_RENAMES = {
    "userid": "user_id",
    "movieid": "movie_id",
    "tagid": "tag_id",
    "imdbid": "imdb_id",
    "tmdbid": "tmdb_id",
}


@dataclass(frozen=True)
class Staging:
    """Staging models with snake-case ID columns and parsed timestamps, as of ``clock`` if set."""

    sources: Archive
    clock: datetime | None = None

    def movies(self) -> DataFrame:
        """Return the movie catalog."""
        return self._master("movie", "movie_id", "title", "genres")

    def links(self) -> DataFrame:
        """Return each movie's IMDb and TMDB IDs."""
        return self._master("link", "movie_id", "imdb_id", "tmdb_id")

    def releases(self) -> DataFrame:
        """Return the manually maintained release dates."""
        return self._master("release", "movie_id", "release_date")

    def genome_tags(self) -> DataFrame:
        """Return the genome tag labels."""
        return self._master("genome_tag", "tag_id", "tag")

    def genome_scores(self) -> DataFrame:
        """Return the relevance scores by movie and genome tag."""
        return self._read(SCORES).selectExpr("movie_id", "tag_id", "relevance")

    def ratings(self) -> DataFrame:
        """Return all ratings with their load time."""
        return self._activity(RATINGS, "rating")

    def tag_extracts(self) -> DataFrame:
        """Return user tags from every load; each load is a full extract."""
        return self._activity(TAGS, "tag")

    def tags(self) -> DataFrame:
        """Return user tags from the latest extract."""
        extracts = self.tag_extracts()
        with_last_load = with_scalar_subquery(
            extracts, "last_load", extracts, "max(loaded_at)"
        )
        return with_last_load.filter("loaded_at = last_load").drop("last_load")

    def _read(self, source: Source) -> DataFrame:
        return self.sources.read(source).withColumnsRenamed(_SNAKE_CASE_RENAMES)

    def _master(self, feed: str, *columns: str) -> DataFrame:
        return self._read(Source("movie_masters", feed)).selectExpr(*columns)

    def _activity(self, source: Source, value_column: str) -> DataFrame:
        timestamp_expr = f"{from_epoch('unix_time')} AS {value_column}_timestamp"
        df = self._read(source).selectExpr(
            "user_id", "movie_id", value_column, timestamp_expr, "loaded_at"
        )
        return df if self.clock is None else filter_loaded_as_of(df, self.clock)


def dim_movies(staging: Staging) -> DataFrame:
    """Build the movie dimension with standardized titles and genre arrays."""
    return staging.movies().selectExpr(
        "movie_id",
        f"{title_case('title')} AS movie_title",
        f"{split_on('genres', '|')} AS genre_array",
        "genres",
    )


def dim_users(staging: Staging) -> DataFrame:
    """Build the dimension of users who have ever rated a movie or appear in the latest tag extract."""
    return (
        staging.ratings()
        .select("user_id")
        .union(staging.tags().select("user_id"))
        .distinct()
    )


def dim_tags(staging: Staging) -> DataFrame:
    """Build the genome tag dimension with title-cased names."""
    return staging.genome_tags().selectExpr(
        "tag_id", f"{title_case('tag')} AS tag_name"
    )


def fact_scores(staging: Staging) -> DataFrame:
    """Return positive, finite relevance scores to four decimals, keeping any that round to 0.0."""
    positive_scores = staging.genome_scores().filter(
        f"relevance > 0 AND {is_finite('relevance')}"
    )
    return positive_scores.selectExpr(
        "movie_id", "tag_id", "round(relevance, 4) AS relevance_score"
    )


def get_non_null_ratings(staging: Staging) -> DataFrame:
    """Return the non-null, finite ratings that feed the fact table, with their load time."""
    return staging.ratings().filter(is_finite("rating"))


def compute_final_fact_ratings(staging: Staging) -> DataFrame:
    """Compute the state of the ratings fact table after all loads, without persisting it."""
    return RATINGS_HIGH_WATER_MARK.kept_rows(
        get_non_null_ratings(staging), "loaded_at"
    ).drop("loaded_at")


def build_movies_with_tags(
    movies: DataFrame, scores: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return one row per movie and scored tag, plus one row for each movie without scores."""
    named_scores = lookup_join(scores, broadcast_if_small(tags), ["tag_id"], "left")
    joined = left_join_children(movies, named_scores, ["movie_id"])
    return joined.selectExpr(
        "movie_id", "movie_title", "genres", "tag_name", "relevance_score"
    )


def build_release_mart(ratings: DataFrame, releases: DataFrame) -> DataFrame:
    """Flag each rating by whether its movie's release date is ``known`` or ``unknown``."""
    flag_expr = "if(release_date IS NULL, 'unknown', 'known') AS release_info_available"
    return lookup_join(ratings, releases, ["movie_id"], "left").selectExpr(
        *ratings.columns, flag_expr
    )


# The columns of each model that must not be null.
REQUIRED_COLUMNS = {
    "movie_dim_movies": ("movie_id", "movie_title"),
    "movie_dim_users": ("user_id",),
    "movie_dim_tags": ("tag_id", "tag_name"),
    "movie_fact_ratings": ("user_id", "movie_id", "rating"),
    "movie_fact_scores": ("movie_id", "tag_id", "relevance_score"),
}


def build_quality_checks(models: Mapping[str, DataFrame]) -> list[Check]:
    """Build the data quality checks for the models named in `REQUIRED_COLUMNS`."""
    checks = {name: ModelChecks(name, models[name]) for name in REQUIRED_COLUMNS}
    return [
        *(
            checks[name].not_null(column)
            for name in checks
            for column in REQUIRED_COLUMNS[name]
        ),
        checks["movie_fact_ratings"].relationship(
            "movie_id", models["movie_dim_movies"], "movie_id"
        ),
        checks["movie_fact_scores"].no_nulls(),
    ]
