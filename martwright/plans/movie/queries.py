"""Movie warehouse jobs and analyses, each run against the source tables in a folder.

Models are written to new scratch tables. Their upstream inputs and the analyses are evaluated
lazily and are not persisted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.hashing import concat_digest, hash_key, surrogate_key
from martwright.functions.sql import literal, all_not_null
from martwright.operators import quality
from martwright.operators.changes import CHANGE_COLUMNS, compute_change_feed
from martwright.operators.frames import aggregate
from martwright.operators.governance import publish_view
from martwright.plans.movie import analyses, biases, models, recommender
from martwright.plans.movie.models import Staging
from martwright.plans.movie.warehouse import (
    REBUILT_MODELS,
    TAG_KEY,
    MovieWarehouse,
    run_movie_warehouse,
)
from martwright.plans.results import count_table_rows, materialize_table
from martwright.sources.archive import Archive, get_load_times, filter_by_load_time
from martwright.sources.csv_files import read_seed, write_seed
from martwright.sources.folders import Folder
from martwright.sources.tables import Table, batch_at

_RAW_TAG_KEY = ["userid", "movieid", "tag"]


def _create_staging(spark: SparkSession, source_dir: str) -> Staging:
    return Staging(Archive(spark, source_dir))


def _create_warehouse(spark: SparkSession, source_dir: str) -> MovieWarehouse:
    return MovieWarehouse(Archive(spark, source_dir), Folder.scratch(spark, "movie"))


def _write_release_csv(staging: Staging) -> str:
    """Export the archived release dates in their original CSV seed format and return the path."""
    path = Folder.scratch(staging.sources.spark, "releases").path
    write_seed(staging.releases(), path)
    return path


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the full pipeline for every load and return each model's row count."""
    sources = Archive(spark, source_dir)
    root = Folder.scratch(spark, "movie")
    return count_table_rows(
        run_movie_warehouse(sources, _write_release_csv(Staging(sources)), root.path)
    )


def staged_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the staged external catalog IDs for each movie."""
    return _create_staging(spark, source_dir).links()


def staged_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all staged ratings with parsed timestamps."""
    return _create_staging(spark, source_dir).ratings().drop("loaded_at")


def staged_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the staged user tags from the latest extract, with parsed timestamps."""
    return _create_staging(spark, source_dir).tags().drop("loaded_at")


def dim_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materialize the movie dimension with standardized titles and genre arrays."""
    return materialize_table(
        models.dim_movies(_create_staging(spark, source_dir)), "movies"
    )


def dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materialize the dimension of users who rated or tagged a movie."""
    return materialize_table(
        models.dim_users(_create_staging(spark, source_dir)), "users"
    )


def dim_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materialize the genome tag dimension with title-cased names."""
    return materialize_table(
        models.dim_tags(_create_staging(spark, source_dir)), "tags"
    )


def fact_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materialize the fact table of positive tag relevance scores."""
    return materialize_table(
        models.fact_scores(_create_staging(spark, source_dir)), "scores"
    )


def fact_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the ratings fact table incrementally, appending only rows past the high-water mark."""
    warehouse = _create_warehouse(spark, source_dir)
    for load_time in get_load_times(warehouse.sources.read(models.RATINGS)):
        warehouse.append_ratings(load_time)
    return warehouse.tables["movie_fact_ratings"].read()


def with_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materialize movies joined to their scored tags, keeping movies that have none."""
    staging = _create_staging(spark, source_dir)
    inputs = (
        models.dim_movies(staging),
        models.fact_scores(staging),
        models.dim_tags(staging),
    )
    return materialize_table(models.build_movies_with_tags(*inputs), "movie-tags")


def release_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materialize the mart of all ratings, flagged by whether the release date is known."""
    staging = _create_staging(spark, source_dir)
    releases = read_seed(spark, _write_release_csv(staging), models.RELEASE_SCHEMA)
    return materialize_table(
        models.build_release_mart(models.compute_final_fact_ratings(staging), releases),
        "release-mart",
    )


def tag_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of user tags across extracts, closing out deleted tags."""
    warehouse = _create_warehouse(spark, source_dir)
    for load_time in get_load_times(warehouse.sources.read(models.TAGS)):
        warehouse.snapshot_tags(load_time)
    versions = warehouse.tables["movie_tag_snapshot"].read()
    return versions.selectExpr(
        "row_key", *TAG_KEY, "valid_from", "valid_to", "opened_at"
    )


def tag_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materialize the inserts, deletes and update pairs between consecutive tag extracts."""
    tags = Archive(spark, source_dir).read(models.TAGS)
    change_log = Table(Folder.scratch(spark, "tag-changes"))
    previous = None
    for load_time in get_load_times(tags):
        extract = filter_by_load_time(tags, load_time).filter(
            all_not_null(_RAW_TAG_KEY)
        )
        current = aggregate(extract, _RAW_TAG_KEY, "max(unix_time) AS unix_time")
        changes = compute_change_feed(previous, current, _RAW_TAG_KEY)
        change_log.append(
            batch_at(load_time),
            changes.selectExpr("*", f"{literal(load_time)} AS loaded_at"),
        )
        previous = current
    return change_log.read().selectExpr(
        "loaded_at", *_RAW_TAG_KEY, *CHANGE_COLUMNS, "unix_time"
    )


def tag_keys(
    spark: SparkSession, source_dir: str, null_marker: str = "_null_"
) -> DataFrame:
    """Generate a digest, surrogate key and numeric hash key per distinct user, movie and tag."""
    distinct_keys = (
        Archive(spark, source_dir)
        .read(models.TAGS)
        .selectExpr(*_RAW_TAG_KEY)
        .distinct()
    )
    return distinct_keys.selectExpr(
        "*",
        f"{concat_digest(*_RAW_TAG_KEY)} AS concat_digest",
        f"{surrogate_key(*_RAW_TAG_KEY, null_marker=null_marker)} AS surrogate_key",
        f"{hash_key(*_RAW_TAG_KEY)} AS hash_key",
    )


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report failures per check and publish the failing rows as ``<model>_<test>_<column>`` views."""
    staging = _create_staging(spark, source_dir)
    model_dfs = {
        name: build_model(staging) for name, build_model in REBUILT_MODELS.items()
    }
    checks = models.build_quality_checks(
        {**model_dfs, "movie_fact_ratings": models.compute_final_fact_ratings(staging)}
    )
    for check in checks:
        view_name = f"{check.model}_{check.test_name}_{check.column_name}".replace(
            "*", "all"
        )
        publish_view(check.failing_rows(), view_name)
    return quality.build_quality_report(checks)


def top_rated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the 20 top-rated movies among those with more than 100 ratings."""
    staging = _create_staging(spark, source_dir)
    return analyses.get_top_rated_movies(
        models.compute_final_fact_ratings(staging), models.dim_movies(staging)
    )


def genre_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the average rating and the number of rated movies per genre."""
    staging = _create_staging(spark, source_dir)
    return analyses.compute_genre_ratings(
        models.compute_final_fact_ratings(staging), models.dim_movies(staging)
    )


def user_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 20 users by rating count, with their average rating."""
    return analyses.compute_user_engagement(
        models.compute_final_fact_ratings(_create_staging(spark, source_dir))
    )


def release_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the movies released each year."""
    return analyses.count_releases_by_year(
        _create_staging(spark, source_dir).releases()
    )


def tag_relevance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 20 tag names by average relevance."""
    staging = _create_staging(spark, source_dir)
    return analyses.compute_tag_relevance(
        models.fact_scores(staging), models.dim_tags(staging)
    )


def adjusted_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return average movie ratings adjusted for user bias and small sample sizes."""
    return biases.compute_adjusted_ratings(
        models.compute_final_fact_ratings(_create_staging(spark, source_dir))
    )


def rating_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return actual and predicted ratings for the latest load, training on all earlier loads."""
    predictions = biases.predict_last_load(_create_staging(spark, source_dir).ratings())
    return predictions.withColumnsRenamed({"user_id": "userid", "movie_id": "movieid"})


def recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recommend the top 10 movies that each user hasn't rated, ranked by score."""
    staging = _create_staging(spark, source_dir)
    model = recommender.PreferenceModel.fit(
        staging.ratings(), models.fact_scores(staging)
    )
    return recommender.recommend(model, staging.ratings(), models.dim_movies(staging))
