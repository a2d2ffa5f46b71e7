"""Jobs and reports for the hotel warehouse, each run against a directory of source tables.

Ingestion jobs replay the archived exports into new scratch tables. Reports read the archived CSV
lines directly without writing any tables.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.frames import aggregate
from martwright.operators.quality import value_counts
from martwright.plans.hotel import bookings, cancellations, reports
from martwright.plans.hotel.warehouse import (
    HotelWarehouse,
    stream_daily_bookings,
    run_hotel_warehouse,
)
from martwright.plans.results import count_table_rows, materialize_table
from martwright.session import create_local_dataframe
from martwright.sources.archive import Archive
from martwright.sources.folders import Folder
from martwright.sources.landing import MalformedLoadError, land_lines_strictly
from martwright.sources.replay import FileReplay
from martwright.sources.tables import Table

# The cancellation model is trained on bookings with a check-in before this date.
FORECAST_FROM = date(2025, 7, 1)


def add_hotel_files(replay: FileReplay, archive: Archive) -> None:
    """Stage the archived booking exports for replay."""
    replay.add_lines(bookings.FEED, archive.table(bookings.SOURCE_TABLE))


def _read_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    return bookings.read_archived_bronze(Archive(spark, source_dir))


def _read_clean_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    return bookings.cleanse(_read_bronze(spark, source_dir))


def bronze_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find raw bookings with an invalid email, a negative amount or reversed dates."""
    return bookings.audit(_read_bronze(spark, source_dir))


def status_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count raw bookings by status to find misspellings before cleansing."""
    return value_counts(_read_bronze(spark, source_dir), "booking_status")


def daily_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the gold table of bookings and revenue per check-in day; return it sorted by date."""
    return materialize_table(
        reports.daily_bookings(_read_clean_bookings(spark, source_dir)), "daily"
    ).orderBy("date")


def city_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the gold table of revenue per city."""
    return materialize_table(
        reports.city_sales(_read_clean_bookings(spark, source_dir)), "city-sales"
    )


def kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the dashboard's four headline KPIs."""
    return reports.compute_kpis(_read_clean_bookings(spark, source_dir))


def trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the dashboard's daily time series of bookings and revenue."""
    return reports.unpivot_daily_trends(
        reports.daily_bookings(_read_clean_bookings(spark, source_dir))
    )


def top_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top five cities by revenue."""
    return reports.get_top_cities(
        reports.city_sales(_read_clean_bookings(spark, source_dir))
    )


def booking_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize bookings by status and by room type."""
    return reports.compute_booking_mix(_read_clean_bookings(spark, source_dir))


def cancellation_model(
    spark: SparkSession, source_dir: str, forecast_from: date = FORECAST_FROM
) -> DataFrame:
    """Predict cancellation probabilities for later bookings using a model fit on earlier ones."""
    return cancellations.predict_cancellations(
        _read_clean_bookings(spark, source_dir), forecast_from
    )
