"""Audit queries that run against a directory of source tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.frames import union_with_label
from martwright.operators.quality import find_duplicates, profile_tables
from martwright.plans.food.feeds import FEEDS
from martwright.plans.food.queries import add_food_files
from martwright.plans.hotel import bookings as hotel
from martwright.plans.hotel.queries import add_hotel_files
from martwright.plans.movie import models as movie
from martwright.plans.rental import models as rental
from martwright.session import run_concurrently
from martwright.sources.archive import Archive
from martwright.sources.folders import Folder
from martwright.sources.replay import FileReplay

SOURCE_TABLES = (
    "food_masters",
    "food_orders",
    "food_order_items",
    "food_deliveries",
    "hotel_csv_lines",
    "rental_bookings",
    "rental_masters",
    "movie_masters",
    "movie_ratings",
    "movie_tags",
    "movie_genome_scores",
    "daily_sales_changes",
)


def table_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every source table: its row count and each column's position, type and null count."""
    archive = Archive(spark, source_dir)
    tables = run_concurrently(
        spark, [partial(archive.table, name) for name in SOURCE_TABLES]
    )
    return profile_tables(dict(zip(SOURCE_TABLES, tables)))


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate values and their counts for four key columns that should be unique."""
    archive = Archive(spark, source_dir)
    staging = movie.Staging(archive)
    duplicates = {
        "movie": find_duplicates(movie.dim_movies(staging), "movie_id"),
        "genome_tag": find_duplicates(movie.dim_tags(staging), "tag_id"),
        "rental_booking": find_duplicates(rental.BOOKING.staged(archive), "booking_id"),
        "hotel_booking": find_duplicates(
            hotel.read_archived_bronze(archive), "booking_id"
        ),
    }
    select_exprs = "string(unique_field) AS unique_field", "n_records"
    subjects = {name: df.selectExpr(*select_exprs) for name, df in duplicates.items()}
    return union_with_label("subject", subjects)


def late_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit rows that incremental loads drop for late, tied or null timestamps, by feed and load."""
    archive = Archive(spark, source_dir)
    audits = {
        entity.name: partial(
            rental.CREATED_AT_HIGH_WATER_MARK.audit, entity.staged(archive), "loaded_at"
        )
        for entity in rental.ENTITIES
    }
    ratings_df = movie.get_non_null_ratings(movie.Staging(archive))
    audits["rating"] = partial(
        movie.RATINGS_HIGH_WATER_MARK.audit, ratings_df, "loaded_at"
    )
    return union_with_label(
        "feed", dict(zip(audits, run_concurrently(spark, audits.values())))
    )
