"""Revenue KPIs over the order-line fact table, and the dashboard metrics derived from them.

Years range from 1 to 9999, so a DataFrame with one row per year or month is small enough for an
unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, desc_nulls_first

from martwright.functions.numbers import format_currency
from martwright.functions.sql import Sql, literal
from martwright.functions.times import month_label
from martwright.operators.frames import aggregate, with_scalar_subquery
from martwright.operators.metrics import (
    REVENUE_KPIS,
    add_period_deltas,
    compute_revenue_kpis,
    top_k,
)
from martwright.plans.food.star import LOCATION, MENU, RESTAURANT

IS_DELIVERED = "delivery_status = 'Delivered'"
CURRENCY = "INR"
LEADERBOARD_SIZE = 10


def _period_columns(*date_parts: str) -> list[Sql]:
    """Return order date parts. Year uses the partition column to allow partition pruning."""
    return [
        "order_year AS year",
        *(f"{part}(order_date) AS {part}" for part in date_parts),
    ]


def _filter_to_year(
    monthly_df: DataFrame, year: int | None, year_expr: Sql = "year"
) -> DataFrame:
    """Filter to ``year``, defaulting to the maximum value of ``year_expr``."""
    target_year_expr = f"coalesce({literal(year)}, max({year_expr}) OVER ())"
    return monthly_df.selectExpr("*", f"{target_year_expr} AS chosen").filter(
        "year = chosen"
    )


def compute_yearly_kpis(fact_df: DataFrame) -> DataFrame:
    """Compute revenue KPIs per year for delivered lines."""
    return compute_revenue_kpis(fact_df.filter(IS_DELIVERED), _period_columns())


def compute_monthly_kpis(fact_df: DataFrame) -> DataFrame:
    """Compute revenue KPIs per month for delivered lines."""
    return compute_revenue_kpis(fact_df.filter(IS_DELIVERED), _period_columns("month"))


def compute_daily_kpis(fact_df: DataFrame) -> DataFrame:
    """Compute revenue KPIs per day for delivered lines."""
    return compute_revenue_kpis(
        fact_df.filter(IS_DELIVERED), _period_columns("month", "day")
    )


def compute_restaurant_monthly_kpis(
    fact_df: DataFrame, restaurants_df: DataFrame
) -> DataFrame:
    """Compute revenue KPIs per month, delivery status and restaurant brand for all lines."""
    return compute_revenue_kpis(
        RESTAURANT.follow(fact_df, restaurants_df, "brand_name AS restaurant_name"),
        [*_period_columns("month"), "delivery_status", "restaurant_name"],
    )


def compute_revenue_by_market(
    fact_df: DataFrame, locations_df: DataFrame, menus_df: DataFrame
) -> DataFrame:
    """Compute revenue KPIs per quarter, state, market tier and menu section for delivered lines."""
    lines_df = LOCATION.follow(
        fact_df.filter(IS_DELIVERED), locations_df, "state_iso", "market_tier"
    )
    return compute_revenue_kpis(
        MENU.follow(lines_df, menus_df, "menu_section"),
        [*_period_columns("quarter"), "state_iso", "market_tier", "menu_section"],
    )


def compute_lifetime_kpis(yearly_df: DataFrame) -> DataFrame:
    """Aggregate all years into one row of revenue, order count and peak line value."""
    return yearly_df.selectExpr(
        "sum(total_revenue) AS lifetime_revenue",
        "coalesce(sum(total_orders), 0) AS lifetime_orders",
        "max(max_order_value) AS peak_line_value",
        f"{format_currency('sum(total_revenue)', CURRENCY)} AS revenue_label",
    )


def compute_year_over_year(yearly_df: DataFrame) -> DataFrame:
    """Add year-over-year KPI changes and flag the most recent year with ``is_latest``."""
    deltas_df = add_period_deltas(yearly_df, "year", REVENUE_KPIS)
    return deltas_df.selectExpr("*", "year = max(year) OVER () AS is_latest")


def get_monthly_trend(monthly_df: DataFrame, year: int | None = None) -> DataFrame:
    """Return revenue and month labels for ``year`` (default: the latest), sorted by month."""
    return (
        _filter_to_year(monthly_df, year)
        .selectExpr(
            "year",
            "month",
            f"{month_label('month')} AS month_label",
            "cast(total_revenue AS decimal(18, 2)) AS total_revenue",
        )
        .orderBy("month")
    )


def get_active_months(activity_df: DataFrame, year: int | None = None) -> DataFrame:
    """Return months with lines of any status in ``year`` (default: the latest with deliveries).

    ``activity_df`` is any DataFrame with ``year``, ``month`` and ``delivery_status``, such as the
    output of `compute_restaurant_monthly_kpis` or `select_status_and_period`.
    """
    monthly_df = aggregate(
        activity_df, ["year", "month"], f"bool_or({IS_DELIVERED}) AS delivered"
    )
    return _filter_to_year(monthly_df, year, "if(delivered, year, NULL)").selectExpr(
        "year", "month"
    )


def select_status_and_period(fact_df: DataFrame) -> DataFrame:
    """Select the year, month and delivery status of each order line."""
    return fact_df.selectExpr(*_period_columns("month"), "delivery_status")


def get_top_restaurants(
    restaurant_kpis_df: DataFrame, year: int | None = None, month: int | None = None
) -> DataFrame:
    """Apply `build_leaderboard` to one month (default: the latest active month)."""
    period_expr = f"max(year) * 100 + coalesce({literal(month)}, max(month))"
    with_period_df = with_scalar_subquery(
        restaurant_kpis_df,
        "chosen",
        get_active_months(restaurant_kpis_df, year),
        period_expr,
    )
    return build_leaderboard(with_period_df.filter("year * 100 + month = chosen"))


def build_leaderboard(restaurant_kpis_df: DataFrame) -> DataFrame:
    """Return the top `compute_restaurant_monthly_kpis` rows, ranked by revenue.

    Status is not filtered, so a brand can appear once per status.
    """
    ranked_df = top_k(
        restaurant_kpis_df,
        LEADERBOARD_SIZE,
        desc_nulls_first("total_revenue"),
        asc("restaurant_name"),
        asc_nulls_last("delivery_status"),
    )
    label_columns = ("place", "year", "month", "restaurant_name", "delivery_status")
    return ranked_df.selectExpr(*label_columns, *REVENUE_KPIS)
