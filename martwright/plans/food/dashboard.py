"""The revenue dashboard, which any Spark session can query from an existing warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.sql import literal
from martwright.operators.metrics import REVENUE_KPIS
from martwright.plans.food import feeds, reports
from martwright.plans.food.warehouse import open_food_warehouse
from martwright.session import create_local_dataframe

_LABEL_COLUMNS = (
    "panel",
    "place",
    "year",
    "month",
    "month_label",
    "restaurant_name",
    "delivery_status",
)


def build_revenue_dashboard(
    spark: SparkSession,
    warehouse_dir: str,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Return the rows of five dashboard panels, numbered per panel by ``place``. Read-only.

    ``lifetime`` and ``year`` cover all years and share one fact table scan. ``trend``,
    ``active_month`` and ``restaurant`` read only the ``year`` partition (default: the latest with
    a delivery). ``restaurant`` also filters on ``month`` (default: that year's last active month).
    """
    warehouse = open_food_warehouse(spark, warehouse_dir)
    fact_df = warehouse.fact.read()
    yearly_df = reports.compute_yearly_kpis(fact_df)
    year_rows = yearly_df.collect()
    local_yearly_df = create_local_dataframe(spark, year_rows, yearly_df.schema)
    if year is None:
        year = max((row.year for row in year_rows), default=None)

    lines_df = fact_df.filter(f"order_year = {literal(year)}")
    active_months_df = reports.get_active_months(
        reports.select_status_and_period(lines_df), year
    )
    month_rows = active_months_df.collect()
    if month is None:
        month = max((row.month for row in month_rows), default=None)
    restaurant_kpis_df = reports.compute_restaurant_monthly_kpis(
        lines_df.filter(f"month(order_date) = {literal(month)}"),
        warehouse.feeds[feeds.RESTAURANTS.name].masked_history(),
    )

    panels = {
        "lifetime": reports.compute_lifetime_kpis(local_yearly_df).selectExpr(
            "1 AS place",
            "lifetime_revenue AS total_revenue",
            "lifetime_orders AS total_orders",
            "peak_line_value AS max_order_value",
        ),
        "year": _add_row_number(
            reports.compute_year_over_year(local_yearly_df), "year"
        ),
        "trend": _add_row_number(
            reports.get_monthly_trend(reports.compute_monthly_kpis(lines_df), year),
            "month",
        ),
        "active_month": _add_row_number(
            create_local_dataframe(spark, month_rows, active_months_df.schema), "month"
        ),
        "restaurant": reports.build_leaderboard(restaurant_kpis_df),
    }
    panel_dfs = [
        df.selectExpr(f"{literal(name)} AS panel", "*") for name, df in panels.items()
    ]
    dashboard_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), panel_dfs
    )
    return dashboard_df.selectExpr(
        *_LABEL_COLUMNS, *REVENUE_KPIS, *(f"{kpi}_delta" for kpi in REVENUE_KPIS)
    )


def _add_row_number(df: DataFrame, order_by: str) -> DataFrame:
    return df.selectExpr("*", f"row_number() OVER (ORDER BY {order_by}) AS place")
