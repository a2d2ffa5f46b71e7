"""Date spine and date dimension builders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from martwright.functions.hashing import hash_key
from martwright.functions.sql import Sql, literal
from martwright.functions.times import date_parts

DEFAULT_LOOKBACK_YEARS = 5


def build_date_spine(
    df: DataFrame, time_expr: Sql, as_of: date, max_days: int | None = None
) -> DataFrame:
    """Build one ``calendar_date`` row per day from the earliest ``time_expr`` through ``as_of``.

    If ``df`` has no non-null timestamps, the spine starts five years before ``as_of``. ``max_days``
    drops the most recent dates, so never join facts to a capped spine: a single early outlier
    would leave recent facts unmatched.
    """
    default_start = f"add_months({literal(as_of)}, -12 * {DEFAULT_LOOKBACK_YEARS})"
    days = f"least(datediff({literal(as_of)}, first_day) + 1, {literal(max_days)})"
    return (
        df.selectExpr(f"coalesce(date(min({time_expr})), {default_start}) AS first_day")
        .selectExpr(
            "first_day",
            f"explode(if({days} > 0, sequence(0, {days} - 1), NULL)) AS step",
        )
        .selectExpr("date_add(first_day, step) AS calendar_date")
    )


def date_key(date_col: str) -> Sql:
    """Return the date dimension key. It is derived from the date alone, so no join is needed."""
    return hash_key(date_col)


def build_date_dimension(
    df: DataFrame, time_expr: Sql, as_of: date, max_days: int | None = None
) -> DataFrame:
    """Build the date dimension by adding `date_key` and calendar attributes to the date spine."""
    key_expr = f"{date_key('calendar_date')} AS date_dim_hk"
    spine_df = build_date_spine(df, time_expr, as_of, max_days)
    return spine_df.selectExpr(key_expr, "*", *date_parts("calendar_date"))
