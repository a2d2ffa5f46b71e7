"""Price, customer and rider analyses over the order-line fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martwright.functions.sql import literal
from martwright.operators.frames import aggregate
from martwright.operators.joins import lookup_join
from martwright.plans.food.reports import IS_DELIVERED

# A parseable delivery estimate: integer minutes with an optional unit suffix.
_ESTIMATED_TIME_PATTERN = r"\A([0-9]{1,4})(?: mins?)?\z"
_MICROS_PER_MINUTE = 60_000_000


def compute_price_changes(menu_history_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Return each menu item's list price changes, with units delivered at the old and new price.

    ``fact_df`` must include ``ordered_at``. A load adds at most one version per item, so its price
    start times are joined as one small array, which avoids join fan-out for popular items.
    """
    item_window = "OVER (PARTITION BY menu_id ORDER BY eff_start_ts)"
    prices_df = menu_history_df.selectExpr(
        "*", f"lag(list_price_inr) {item_window} AS old_price"
    )
    prices_df = prices_df.filter("old_price IS DISTINCT FROM list_price_inr")
    start_times_df = aggregate(
        prices_df, ["menu_id"], "collect_list(eff_start_ts) AS starts"
    )
    units_sold_df = aggregate(
        lookup_join(
            fact_df.filter(IS_DELIVERED), start_times_df, ["menu_id"]
        ).selectExpr(
            "menu_id",
            "quantity",
            "array_max(filter(starts, x -> x <= ordered_at)) AS eff_start_ts",
        ),
        ["menu_id", "eff_start_ts"],
        "sum(quantity) AS units",
    )
    changes_df = prices_df.join(
        units_sold_df, ["menu_id", "eff_start_ts"], "left"
    ).selectExpr(
        "menu_id",
        "eff_start_ts AS changed_at",
        "restaurant_id_fk AS restaurant_id",
        "dish_title",
        "old_price",
        "list_price_inr AS new_price",
        f"lag(eff_start_ts) {item_window} AS old_price_since",
        f"lead(eff_start_ts) {item_window} AS new_price_until",
        f"coalesce(lag(units) {item_window}, 0) AS units_before",
        "coalesce(units, 0) AS units_after",
    )
    return changes_df.filter("old_price_since IS NOT NULL")


def compute_customer_cohorts(fact_df: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue by cohort (month of a customer's first delivered
    order). Windows run over monthly aggregates, so very active customers don't cause skew.
    """
    monthly_df = aggregate(
        fact_df.filter(IS_DELIVERED),
        ["customer_id", "trunc(order_date, 'month') AS month"],
        "count(DISTINCT order_id) AS orders",
        "sum(subtotal) AS revenue",
    ).selectExpr("*", "min(month) OVER (PARTITION BY customer_id) AS cohort_month")
    months_since = (
        "(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month)"
    )
    cohorts_df = aggregate(
        monthly_df,
        ["cohort_month", f"{months_since} AS months_since"],
        "count(*) AS active_customers",
        "sum(orders) AS total_orders",
        "cast(sum(revenue) AS decimal(24, 2)) AS total_revenue",
    )
    cohort_size = "max(active_customers) OVER (PARTITION BY cohort_month)"
    return cohorts_df.selectExpr(
        "cohort_month",
        "months_since",
        f"{cohort_size} AS cohort_size",
        "active_customers",
        "total_orders",
        "total_revenue",
        f"active_customers / {cohort_size} AS retention",
    )


def compute_rider_performance(fact_df: DataFrame, riders_df: DataFrame) -> DataFrame:
    """Compute total, delivered and late orders and average delivery time per rider and month.

    ``fact_df`` needs ``ordered_at`` and ``delivered_ts``; ``riders_df`` holds current versions.
    """
    has_duration = f"{IS_DELIVERED} AND delivered_ts >= ordered_at"
    eta_minutes = f"try_cast(regexp_extract(estimated_time, {literal(_ESTIMATED_TIME_PATTERN)}) AS bigint)"
    orders_df = fact_df.selectExpr(
        "order_id",
        "delivery_agent_id",
        "order_year AS year",
        "month(order_date) AS month",
        f"{IS_DELIVERED} AS delivered",
        f"if({has_duration}, {_to_micros('delivered_ts')} - {_to_micros('ordered_at')}, NULL) AS took",
        f"{eta_minutes} * {_MICROS_PER_MINUTE} AS promised",
    ).distinct()
    measures = {
        "total_orders": "count(*)",
        "delivered_orders": "count_if(delivered)",
        "timed_orders": "count(took)",
        "avg_minutes": f"avg(took) / {_MICROS_PER_MINUTE}",
        "estimated_orders": "count(took, promised)",
        "late_orders": "count_if(took > promised)",
    }
    grain = ["delivery_agent_id", "year", "month"]
    monthly_df = aggregate(
        orders_df, grain, *(f"{sql} AS {name}" for name, sql in measures.items())
    )
    names_df = riders_df.selectExpr("delivery_agent_id", "rider_name")
    return monthly_df.join(names_df, "delivery_agent_id").selectExpr(
        *grain, "rider_name", *measures
    )


def _to_micros(column: str) -> str:
    """Build SQL that converts a TIMESTAMP_NTZ to microseconds, so DST can't affect durations."""
    seconds = f"unix_date(date({column})) * 86400L + hour({column}) * 3600 + minute({column}) * 60"
    return f"(({seconds}) * 1000000 + bigint(extract(SECOND FROM {column}) * 1000000))"
