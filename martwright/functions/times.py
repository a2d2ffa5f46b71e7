"""Timezone-naive timestamps and calendar attributes."""

from __future__ import annotations

from datetime import datetime, timedelta

from martwright.functions.sql import Sql, literal

EPOCH = datetime(1970, 1, 1)

_MIN_EPOCH_SECONDS = (datetime.min - EPOCH) // timedelta(seconds=1)
_MAX_EPOCH_SECONDS = (datetime.max - EPOCH) // timedelta(seconds=1)


def from_epoch(seconds: Sql) -> Sql:
    """Convert Unix epoch seconds to a UTC timestamp; null outside years 1-9999."""
    in_range = (
        f"{seconds} >= {_MIN_EPOCH_SECONDS} AND {seconds} <= {_MAX_EPOCH_SECONDS}"
    )
    return f"if({in_range}, timestampadd(SECOND, {seconds}, {literal(EPOCH)}), NULL)"


def from_epoch_micros(micros: Sql) -> Sql:
    """Convert Unix epoch microseconds to a UTC timestamp."""
    return f"timestampadd(MICROSECOND, {micros}, {literal(EPOCH)})"


def utc_now() -> Sql:
    """Return the query start time in UTC."""
    return from_epoch_micros("unix_micros(current_timestamp())")


def date_parts(date_expr: Sql) -> list[Sql]:
    """Return aliased calendar attributes for a date, using ISO weeks and Sunday as weekday 0."""
    return [
        f"year({date_expr}) AS year_nbr",
        f"quarter({date_expr}) AS quarter_nbr",
        f"month({date_expr}) AS month_nbr",
        f"weekofyear({date_expr}) AS week_of_year",
        f"dayofyear({date_expr}) AS day_of_year",
        f"dayofweek({date_expr}) - 1 AS day_of_week",
        f"dayofmonth({date_expr}) AS day_of_month",
        f"dayname({date_expr}) AS weekday_name",
    ]


def month_label(month: Sql) -> Sql:
    """Convert a month number (1-12) to its abbreviation, ``Jan`` to ``Dec``."""
    return f"monthname(make_date({EPOCH.year}, {month}, 1))"
