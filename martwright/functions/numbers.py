"""Numeric expressions for ratios, bucketing and currency formatting."""

from __future__ import annotations

from collections.abc import Mapping

from martwright.functions.sql import Sql, first_matching_label, literal


def safe_ratio(numerator: Sql, denominator: Sql, scale: int = 2) -> Sql:
    """Divide and round half away from zero, returning null when the denominator is zero."""
    return f"round(try_divide({numerator}, {denominator}), {scale})"


def is_finite(number: Sql) -> Sql:
    """Check that a double is neither NaN nor infinite."""
    return f"(abs({number}) < double('inf'))"


def bucketize(value: Sql, buckets: Mapping[str, Sql], default: str) -> Sql:
    """Label ``value`` by the first matching condition, such as ``< 100``; null gets ``default``."""
    return first_matching_label(
        {label: f"{value} {cond}" for label, cond in buckets.items()}, default
    )


def format_currency(amount: Sql, currency: str, scale: int = 1) -> Sql:
    """Format an amount for display, such as ``INR 1,234.5``, rounding half to even."""
    return f"concat({literal(currency)}, ' ', format_number(bround({amount}, {scale}), {scale}))"
