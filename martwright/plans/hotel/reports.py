"""Gold tables and dashboard metrics built from cleansed bookings of any status and currency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from martwright.operators.frames import aggregate
from martwright.operators.metrics import top_k

DAILY_SCHEMA = "date date, total_booking bigint, total_revenue double"
NUM_TOP_CITIES = 5
BREAKDOWN_COLUMNS = ["booking_status", "room_type"]

_TOTAL_REVENUE_EXPR = "sum(total_amount) AS total_revenue"


def daily_bookings(bookings: DataFrame) -> DataFrame:
    """Aggregate the booking count and revenue by check-in ``date``."""
    return aggregate(
        bookings,
        ["check_in_date AS date"],
        "count(*) AS total_booking",
        _TOTAL_REVENUE_EXPR,
    )


def merge_totals(existing: DataFrame | None, increment: DataFrame) -> DataFrame:
    """Add ``increment`` to existing totals, such as `daily_bookings`, keyed by the first column."""
    if existing is None:
        return increment
    key, *sum_columns = increment.columns
    return aggregate(
        existing.unionByName(increment),
        [key],
        *(f"sum({x}) AS {x}" for x in sum_columns),
    )


def city_sales(bookings: DataFrame) -> DataFrame:
    """Aggregate revenue by hotel city."""
    return aggregate(bookings, ["hotel_city"], _TOTAL_REVENUE_EXPR)


def compute_kpis(bookings: DataFrame) -> DataFrame:
    """Return one row with the average booking value and total guests, bookings and revenue."""
    return bookings.selectExpr(
        "avg(total_amount) AS avg_booking_value",
        "sum(num_guests) AS total_guests",
        "count(*) AS total_bookings",
        _TOTAL_REVENUE_EXPR,
    )


def unpivot_daily_trends(daily_totals: DataFrame) -> DataFrame:
    """Unpivot daily totals for the line charts: one ``value`` per ``series`` and ``date``, sorted."""
    unpivoted = daily_totals.unpivot(
        "date", ["total_booking", "total_revenue"], "series", "value"
    )
    return unpivoted.selectExpr("series", "date", "value").orderBy("series", "date")


def get_top_cities(sales: DataFrame) -> DataFrame:
    """Return the `city_sales` rows with the highest revenue."""
    non_null_sales = sales.filter("total_revenue IS NOT NULL")
    return top_k(
        non_null_sales,
        NUM_TOP_CITIES,
        desc("total_revenue"),
        asc_nulls_last("hotel_city"),
    )


def compute_booking_mix(bookings: DataFrame) -> DataFrame:
    """Count bookings per ``category`` for each of the `BREAKDOWN_COLUMNS` in a single scan."""
    categories = bookings.unpivot([], BREAKDOWN_COLUMNS, "breakdown", "category")
    return aggregate(
        categories, ["breakdown", "category"], "count(*) AS total_bookings"
    )
