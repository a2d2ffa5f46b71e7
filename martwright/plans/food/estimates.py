"""Approximate order metrics from fixed-size sketches that merge across tasks regardless of skew."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martwright.functions.sql import Sql, literals
from martwright.operators.frames import aggregate

# 2**15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
SKETCH_PRECISION = 15

# Quantile rank error is at most 0.1% of a group's row count.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approximate_activity(orders_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct orders and customers per month and per year (null month).

    ``orders_df`` may have multiple records per order. Yearly estimates merge the monthly sketches.
    """
    customer_hash = "if(customer_uid_fk IS NULL, NULL, xxhash64(customer_uid_fk))"
    monthly_df = aggregate(
        orders_df,
        ["trunc(ordered_at, 'month') AS first_day"],
        "count(ordered_at) AS raw_rows",
        f"hll_sketch_agg(order_id, {SKETCH_PRECISION}) AS orders",
        f"hll_sketch_agg({customer_hash}, {SKETCH_PRECISION}) AS customers",
    )
    rollup_expr = "explode(array(month(first_day), NULL)) AS month"
    return aggregate(
        monthly_df.filter("raw_rows > 0").selectExpr("*", rollup_expr),
        ["year(first_day) AS year", "month"],
        "sum(raw_rows) AS raw_rows",
        f"{_estimate('orders')} AS approx_orders",
        f"{_estimate('customers')} AS approx_customers",
    )


def _estimate(sketches: Sql) -> Sql:
    merged = f"hll_union_agg({sketches})"
    # An unmerged sketch's estimate depends on update order. The self-union forces an estimate from
    # the registers alone, so duplicate or reordered rows can't change the result.
    return f"hll_sketch_estimate(hll_union({merged}, {merged}))"


def estimate_order_value_quantiles(headers_df: DataFrame) -> DataFrame:
    """Return the count and approximate `QUANTILES` of non-null order totals per restaurant."""
    probabilities = f"array({literals(QUANTILES.values())})"
    quantiles_expr = (
        f"percentile_approx(order_total_inr, {probabilities}, {QUANTILE_ACCURACY})"
    )
    return aggregate(
        headers_df.filter("order_total_inr IS NOT NULL"),
        ["restaurant_id_fk"],
        "count(*) AS order_count",
        *(
            f"{quantiles_expr}[{index}] AS {name}"
            for index, name in enumerate(QUANTILES)
        ),
    )
