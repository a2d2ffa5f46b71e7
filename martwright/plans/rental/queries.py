"""Rental warehouse jobs and analytical queries, each run against a directory of source tables.

Jobs that maintain tables replay the loads sequentially into new scratch tables. Their upstream
inputs and the analytical queries use lazy plans that are not materialized.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.sql import literal
from martwright.operators.frames import union_with_label
from martwright.operators.quality import enforce_quality, build_quality_report
from martwright.plans.rental import models
from martwright.plans.rental.models import (
    BOOKING,
    ENTITIES,
    HOST,
    LISTING,
    Entity,
    Snapshot,
)
from martwright.plans.rental.warehouse import RentalWarehouse, run_rental_warehouse
from martwright.plans.results import count_table_rows, materialize_table
from martwright.session import run_pipelined, run_concurrently
from martwright.sources.archive import Archive, get_load_times
from martwright.sources.folders import Folder

STAY_COLUMNS = ("nights_booked", "booking_id", "booking_amount")


def _create_warehouse(archive: Archive) -> RentalWarehouse:
    return RentalWarehouse(archive, Folder.scratch(archive.spark, "rental"))


def _build_final_wide_table(spark: SparkSession, source_dir: str) -> DataFrame:
    archive = Archive(spark, source_dir)
    bronze_dfs = run_concurrently(
        spark, [partial(entity.final_bronze, archive) for entity in ENTITIES]
    )
    return models.wide(
        {entity.name: entity.silver(df) for entity, df in zip(ENTITIES, bronze_dfs)}
    )


def _build_silver_table(
    spark: SparkSession, source_dir: str, entity: Entity
) -> DataFrame:
    warehouse = _create_warehouse(Archive(spark, source_dir))
    steps = partial(warehouse.load_bronze, entity), partial(
        warehouse.merge_silver, entity
    )
    run_pipelined(spark, get_load_times(entity.staged(warehouse.sources)), *steps)
    return warehouse.silver[entity.name].read()


def _build_snapshot_history(
    spark: SparkSession, source_dir: str, snapshot: Snapshot
) -> DataFrame:
    warehouse = _create_warehouse(Archive(spark, source_dir))
    warehouse.run_snapshot(snapshot)
    return warehouse.snapshots[snapshot.name].read().drop("opened_at")


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the full warehouse pipeline for each load and return the row count of each table."""
    archive = Archive(spark, source_dir)
    root = Folder.scratch(spark, "rental")
    return count_table_rows(run_rental_warehouse(archive, root.path))


def bronze_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incrementally load each feed into bronze and return the ingested records."""
    warehouse = _create_warehouse(Archive(spark, source_dir))

    def load_entity(entity: Entity) -> DataFrame:
        for load_time in get_load_times(entity.staged(warehouse.sources)):
            warehouse.load_bronze(entity, load_time)
        record_key_expr = f"string({entity.key}) AS record_key"
        bronze_df = warehouse.bronze[entity.name].read()
        return bronze_df.selectExpr(
            "row_no", record_key_expr, "created_at", "loaded_at"
        )

    bronze_dfs = run_concurrently(
        spark, [partial(load_entity, entity) for entity in ENTITIES]
    )
    return union_with_label(
        "feed", {entity.name: df for entity, df in zip(ENTITIES, bronze_dfs)}
    )


def silver_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest state of each booking, with the total price of the stay."""
    return _build_silver_table(spark, source_dir, BOOKING)


def silver_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest state of each listing, with its nightly price band."""
    return _build_silver_table(spark, source_dir, LISTING)


def silver_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each host's latest state, with an underscore-separated name and response quality band."""
    return _build_silver_table(spark, source_dir, HOST)


def wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materialize the wide table of bookings joined to their listings and hosts."""
    return materialize_table(_build_final_wide_table(spark, source_dir), "rental-wide")


def fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materialize the fact table, with three keys and eight measures per booking."""
    return materialize_table(
        models.fact(_build_final_wide_table(spark, source_dir)), "rental-fact"
    )


def dim_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of booking dates and statuses, versioned by source time."""
    return _build_snapshot_history(spark, source_dir, models.DIM_BOOKINGS)


def dim_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of booked listings, versioned by source time."""
    return _build_snapshot_history(spark, source_dir, models.DIM_LISTINGS)


def dim_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of hosts with booked listings, versioned by source time."""
    return _build_snapshot_history(spark, source_dir, models.DIM_HOSTS)


def listing_as_of_booking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the price band in effect when each booking was recorded, and the current band."""
    warehouse = _create_warehouse(Archive(spark, source_dir))
    warehouse.run_snapshot(models.DIM_LISTINGS)
    listing_history = warehouse.snapshots[models.DIM_LISTINGS.name].read()
    return models.join_as_of_and_current_price_bands(
        warehouse.silver[BOOKING.name].read(), listing_history
    )


def revenue_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate bookings and revenue by country, city, price band and host response quality."""
    return models.compute_revenue_by_segment(_build_final_wide_table(spark, source_dir))


def source_test(
    spark: SparkSession,
    source_dir: str,
    min_amount: float = models.MINIMUM_BOOKING_AMOUNT,
) -> DataFrame:
    """Return staged bookings with an amount below ``min_amount`` and log a warning about them."""
    check = models.build_booking_amount_check(
        BOOKING.staged(Archive(spark, source_dir)), min_amount
    )
    enforce_quality(build_quality_report([check]))
    severity_expr = f"{literal(check.severity)} AS severity"
    return check.failing_rows().selectExpr(
        "row_no", BOOKING.key, check.column_name, severity_expr
    )


def stays_by_flag(
    spark: SparkSession,
    source_dir: str,
    flag: int = 2,
    columns: Sequence[str] = STAY_COLUMNS,
) -> DataFrame:
    """Select ``columns`` from bronze bookings: multi-night if ``flag`` is 1, otherwise one-night."""
    return models.filter_stays_by_length(
        BOOKING.final_bronze(Archive(spark, source_dir)), flag, columns
    )
