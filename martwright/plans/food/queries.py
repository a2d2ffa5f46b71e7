"""Jobs and reports for the food warehouse, each run against a directory of source tables.

Jobs that maintain tables replay the archived loads one by one into new scratch tables. Reports
compute the final star schema in a single lazy plan without writing any tables.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.sql import column_list
from martwright.operators.calendar import build_date_dimension
from martwright.operators.frames import union_with_label
from martwright.operators.governance import PII_MASK, mask_columns, publish_view
from martwright.operators.history import summarize_scd2_integrity
from martwright.plans.food import analyses, checks, estimates, feeds, reports
from martwright.plans.food.dashboard import build_revenue_dashboard
from martwright.plans.food.feeds import Dimension, Feed
from martwright.plans.food.hubs import FeedTables, final_hub_rows
from martwright.plans.food.star import (
    AGENT,
    LOCATION,
    MENU,
    RESTAURANT,
    DimensionLink,
    StarSchema,
)
from martwright.plans.results import count_table_rows
from martwright.session import create_local_dataframe, materialize, run_concurrently
from martwright.sources.archive import Archive
from martwright.sources.folders import Folder
from martwright.sources.replay import FileReplay
from martwright.sources.tables import Table, batch_at

# The run date, which is also the last day of the date dimension.
AS_OF = date(2025, 10, 1)

# Limits only the standalone date dimension, not the warehouse's date dimension or fact table.
MAX_CALENDAR_DAYS = 10_000


def _get_run_timestamp(as_of: date) -> datetime:
    return datetime.combine(as_of, time())


def _get_column_names(feed: Feed) -> list[str]:
    return [field.name for field in feed.fields]


def add_food_files(
    replay: FileReplay, archive: Archive, numbered: bool = False
) -> None:
    """Stage the CSV files of all nine feeds for replay."""
    run_concurrently(
        archive.spark,
        [
            partial(
                replay.add_records,
                feed.name,
                archive.read(feed.source),
                feed.layout(numbered).fields,
            )
            for feed in feeds.FEEDS
        ],
    )


def _replay_feed(
    spark: SparkSession, source_dir: str, feed: Feed, dimension: Dimension | None = None
) -> FeedTables:
    tables = FeedTables(Folder.scratch(spark, "food"), feed, dimension)
    tables.backfill(Archive(spark, source_dir))
    tables.refine()
    return tables


def _stream_feed(
    spark: SparkSession, source_dir: str, feed: Feed, dimension: Dimension | None = None
) -> FeedTables:
    tables = FeedTables(Folder.scratch(spark, "food"), feed, dimension)
    for _ in tables.replay(Archive(spark, source_dir)):
        tables.follow()
    return tables


def _build_hub(
    spark: SparkSession, source_dir: str, feed: Feed, *extra_columns: str
) -> DataFrame:
    hub_df = _replay_feed(spark, source_dir, feed).hub.read()
    return hub_df.selectExpr(
        feed.sequence_key, *_get_column_names(feed), "src_file", *extra_columns
    )


def _build_dimension(
    spark: SparkSession, source_dir: str, dimension: Dimension
) -> DataFrame:
    return _replay_feed(spark, source_dir, dimension.feed, dimension).masked_history()


def _build_star_schema(
    spark: SparkSession, source_dir: str, *links: DimensionLink
) -> StarSchema:
    return StarSchema.from_archive(Archive(spark, source_dir), AS_OF, links)


def location_hub(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest record per served location, with its state code, flags and market tier."""
    hub_df = _replay_feed(spark, source_dir, feeds.LOCATIONS).hub.read()
    attributes = feeds.DIM_LOCATION.attributes
    return hub_df.selectExpr(
        "location_id", *attributes, "row_effective_ts", "row_updated_ts"
    )


def restaurant_hub(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest record per restaurant."""
    return _build_hub(spark, source_dir, feeds.RESTAURANTS)


def customer_hub(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest record per customer, unmasked, with the load time of its last write."""
    return _build_hub(spark, source_dir, feeds.CUSTOMERS, "refined_at")


def address_hub(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest record per customer address."""
    return _build_hub(spark, source_dir, feeds.ADDRESSES)


def menu_hub(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest record per menu item."""
    return _build_hub(spark, source_dir, feeds.MENUS)


def agent_hub(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest record per rider."""
    return _build_hub(spark, source_dir, feeds.AGENTS)


def delivery_hub(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest record per delivery, order and rider; a change of rider adds a row."""
    return _build_hub(spark, source_dir, feeds.DELIVERIES)


def order_header(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order headers. Only total, status, payment and update time are mutable."""
    return _build_hub(spark, source_dir, feeds.ORDERS)


def order_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order lines. Their order and menu item keys are immutable after insert."""
    return _build_hub(spark, source_dir, feeds.ORDER_LINES)


def agents_when_changed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert riders with change detection, so unchanged rows keep their lineage."""
    dimension = feeds.DIM_AGENT
    feed = replace(dimension.feed, compare=dimension.attributes)
    hub_df = _replay_feed(spark, source_dir, feed).hub.read()
    lineage_columns = ("src_file", "refined_at", "update_count")
    riders_df = hub_df.selectExpr(*feed.keys, *dimension.attributes, *lineage_columns)
    return riders_df.withColumnsRenamed(dict(dimension.renames))


def masked_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish a view of the customer hub with phone, email and gender masked."""
    hub_df = _replay_feed(spark, source_dir, feeds.CUSTOMERS).hub.read()
    profile_columns = (
        "full_name",
        "phone",
        "email_addr",
        "auth_channel",
        "gender_code",
        "birth_date",
    )
    masks = {**feeds.DIM_CUSTOMER.masks, "gender_code": PII_MASK}
    masked_df = mask_columns(hub_df.selectExpr("customer_uid", *profile_columns), masks)
    return publish_view(masked_df, "food_masked_customers")


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the SCD2 dimension of served locations."""
    return _build_dimension(spark, source_dir, feeds.DIM_LOCATION)


def dim_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the SCD2 restaurant dimension and return it with phone masked."""
    return _build_dimension(spark, source_dir, feeds.DIM_RESTAURANT)


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the SCD2 customer dimension and return it with phone and email masked."""
    return _build_dimension(spark, source_dir, feeds.DIM_CUSTOMER)


def dim_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the SCD2 customer address dimension."""
    return _build_dimension(spark, source_dir, feeds.DIM_ADDRESS)


def dim_menu(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the SCD2 dimension of menu items and their prices."""
    return _build_dimension(spark, source_dir, feeds.DIM_MENU)


def dim_agent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the SCD2 rider dimension."""
    return _build_dimension(spark, source_dir, feeds.DIM_AGENT)


def dim_date(spark: SparkSession, source_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Write the date dimension from the first order date through ``as_of``, up to 10,000 days."""
    headers_df = final_hub_rows(Archive(spark, source_dir), feeds.ORDERS, "ordered_at")
    date_table = Table(Folder.scratch(spark, "calendar"))
    dates_df = build_date_dimension(headers_df, "ordered_at", as_of, MAX_CALENDAR_DAYS)
    date_table.refill(batch_at(_get_run_timestamp(as_of)), dates_df)
    return date_table.read()


def fact_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines excluded from the fact table, with the reason, to trace lost revenue."""
    return _build_star_schema(spark, source_dir).gaps()


def yearly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the warehouse's main report: five revenue KPIs per year for delivered lines."""
    return publish_view(
        reports.compute_yearly_kpis(_build_star_schema(spark, source_dir).fact()),
        "food_yearly_kpis",
    )


def monthly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish five revenue KPIs per month for delivered lines."""
    return publish_view(
        reports.compute_monthly_kpis(_build_star_schema(spark, source_dir).fact()),
        "food_monthly_kpis",
    )


def daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish five revenue KPIs per day for delivered lines."""
    return publish_view(
        reports.compute_daily_kpis(_build_star_schema(spark, source_dir).fact()),
        "food_daily_kpis",
    )


def restaurant_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish five revenue KPIs per month, delivery status and restaurant brand."""
    star = _build_star_schema(spark, source_dir)
    report_df = reports.compute_restaurant_monthly_kpis(
        star.fact(), star.dimensions[RESTAURANT.role]
    )
    return publish_view(report_df, "food_restaurant_monthly")


def revenue_by_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute delivered revenue by quarter, state, market tier and menu section."""
    star = _build_star_schema(spark, source_dir, LOCATION, MENU)
    locations_df = star.dimensions[LOCATION.role]
    menus_df = star.dimensions[MENU.role]
    return reports.compute_revenue_by_market(star.fact(), locations_df, menus_df)


def lifetime_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the dashboard's headline KPIs: lifetime revenue, order count and peak line value."""
    return reports.compute_lifetime_kpis(yearly_kpis(spark, source_dir))


def year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute yearly KPIs and their change from the previous calendar year."""
    return reports.compute_year_over_year(yearly_kpis(spark, source_dir))


def monthly_trend(
    spark: SparkSession, source_dir: str, year: int | None = None
) -> DataFrame:
    """Return monthly delivered revenue with month labels for ``year`` (default: the latest)."""
    return reports.get_monthly_trend(monthly_kpis(spark, source_dir), year)


def active_months(
    spark: SparkSession, source_dir: str, year: int | None = None
) -> DataFrame:
    """Return the months of a year for which a leaderboard is available."""
    return reports.get_active_months(
        reports.select_status_and_period(_build_star_schema(spark, source_dir).fact()),
        year,
    )


def top_restaurants(
    spark: SparkSession,
    source_dir: str,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Return the top ten restaurant rows by revenue for a month (default: the latest)."""
    restaurant_kpis_df = materialize(
        restaurant_monthly(spark, source_dir), "restaurant-months"
    )
    return reports.get_top_restaurants(restaurant_kpis_df, year, month)


def menu_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each menu item price change, with the units delivered before and after it."""
    menu_history_df, star = run_concurrently(
        spark,
        [
            partial(_build_dimension, spark, source_dir, feeds.DIM_MENU),
            partial(_build_star_schema, spark, source_dir),
        ],
    )
    return analyses.compute_price_changes(menu_history_df, star.fact("ordered_at"))


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute retention and spend over time for each monthly cohort of new customers."""
    return analyses.compute_customer_cohorts(
        _build_star_schema(spark, source_dir).fact()
    )


def rider_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute order counts, delivery times and late deliveries per rider and month."""
    star = _build_star_schema(spark, source_dir, AGENT)
    fact_df = star.fact("ordered_at", "delivered_ts")
    return analyses.compute_rider_performance(fact_df, star.dimensions[AGENT.role])


def dimension_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that each stored dimension has one current version and a contiguous history per key."""

    def check_dimension(dimension: Dimension) -> DataFrame:
        history_df = _build_dimension(spark, source_dir, dimension).selectExpr(
            dimension.key,
            dimension.hash_key,
            "eff_start_ts",
            "eff_end_ts",
            "is_current_row",
        )
        # Materialize so the batches are resolved once rather than once per check.
        versions_df = materialize(history_df, "versions")
        report_df = summarize_scd2_integrity(
            versions_df, dimension.key, dimension.hash_key
        )
        return create_local_dataframe(spark, report_df.collect(), report_df.schema)

    checks_by_name = {
        dim.name: partial(check_dimension, dim) for dim in feeds.DIMENSIONS
    }
    results = run_concurrently(spark, checks_by_name.values())
    return union_with_label("dimension", dict(zip(checks_by_name, results)))


def order_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orders whose header and line totals differ, plus unmatched headers and lines."""
    archive = Archive(spark, source_dir)
    return checks.reconcile_orders(
        final_hub_rows(archive, feeds.ORDERS, "order_total_inr"),
        final_hub_rows(archive, feeds.ORDER_LINES, "order_id_fk", "line_total_inr"),
    )


def orphan_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find hub rows whose foreign key has no matching parent row."""
    return checks.find_foreign_key_violations(_build_star_schema(spark, source_dir))


def rejection_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rejected records per feed and load to help detect a broken upstream source."""
    archive = Archive(spark, source_dir)
    counts = {
        feed.name: checks.count_rejections(feed, feed.landed(archive))
        for feed in feeds.FEEDS
    }
    return union_with_label("feed", counts)


def restaurant_constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insert restaurant records that satisfy the table constraints and return the violations."""
    raw_df = feeds.RESTAURANTS.landed(Archive(spark, source_dir))
    table = Table(Folder.scratch(spark, "restaurants"))
    return checks.insert_valid_restaurants(table, raw_df, _get_run_timestamp(AS_OF))


def approximate_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct orders and customers per month and year directly from the raw feed."""
    raw_df = feeds.ORDERS.landed(Archive(spark, source_dir))
    return estimates.approximate_activity(feeds.ORDERS.accepted(raw_df))


def order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per restaurant."""
    archive = Archive(spark, source_dir)
    headers_df = final_hub_rows(
        archive, feeds.ORDERS, "restaurant_id_fk", "order_total_inr"
    )
    return estimates.estimate_order_value_quantiles(headers_df)


def stream_order_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the order hub with a streaming upsert that stops and restarts between loads."""
    hub_df = _stream_feed(spark, source_dir, feeds.ORDERS).hub.read()
    loads_seen_expr = "update_count + 1 AS loads_seen"
    return hub_df.selectExpr(
        *_get_column_names(feeds.ORDERS), "inserted_at", "refined_at", loads_seen_expr
    )


def stream_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The unmasked customer history, kept by a stream that updates hub and dimension together."""
    dimension = feeds.DIM_CUSTOMER
    history_table = _stream_feed(spark, source_dir, dimension.feed, dimension).history
    return history_table.read().drop(dimension.hash_key)
