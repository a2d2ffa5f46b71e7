"""Audit and cleanse raw hotel bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martwright.functions.parsing import read_date, read_decimal, read_whole
from martwright.functions.sql import Sql, literal
from martwright.functions.text import (
    clean_email,
    fix_spelling,
    looks_like_email,
    title_case,
)
from martwright.operators.constraints import Field, conform_rows, get_rejected_rows
from martwright.sources.archive import Archive
from martwright.sources.csv_files import CsvLayout, parse_well_formed_lines
from martwright.sources.replay import mark_headers

FEED = "hotel"
SOURCE_TABLE = "hotel_csv_lines"

# Maps misspelled statuses to their canonical values.
STATUS_CORRECTIONS = {"confirmeeed": "Confirmed", "confirmd": "Confirmed"}


def make_booking_fields(amount_scale: int = 0) -> tuple[Field, ...]:
    """Return booking fields in CSV order. Amounts become absolute values, at scale 0 by default."""

    def parse_amount(raw_expr: Sql) -> Sql:
        amount_expr = (
            read_decimal(raw_expr, 38, amount_scale)
            if amount_scale
            else read_whole(raw_expr)
        )
        return f"abs(double({amount_expr}))"

    def make_field(name: str, *args, **kwargs) -> Field:
        return Field(name, name, *args, **kwargs)

    return (
        make_field("booking_id"),
        make_field("hotel_id"),
        make_field("hotel_city", title_case),
        make_field("customer_id"),
        make_field("customer_name", title_case),
        make_field("customer_email", clean_email),
        make_field("check_in_date", read_date, required=True),
        make_field("check_out_date", read_date, required=True),
        make_field("room_type"),
        make_field("num_guests", read_whole, strict=True),
        make_field("total_amount", parse_amount),
        make_field("currency"),
        make_field(
            "booking_status", lambda status: fix_spelling(status, STATUS_CORRECTIONS)
        ),
    )


FIELDS = make_booking_fields()
LAYOUT = CsvLayout([field.raw for field in FIELDS], null_tokens=("", "NULL", "null"))


def read_archived_bronze(archive: Archive) -> DataFrame:
    """Parse all archived files into bronze rows without writing the bronze table."""
    lines_df = mark_headers(archive.table(SOURCE_TABLE)).filter("NOT is_header")
    return parse_well_formed_lines(lines_df.selectExpr("src_file", "csv_line"), LAYOUT)


def audit(bronze: DataFrame) -> DataFrame:
    """Return one row per raw booking and failed check, with the invalid value, in a single scan."""

    def build_check(
        name: str,
        failure_condition: Sql,
        bad_value: Sql,
        other_value: Sql = "string(NULL)",
    ) -> Sql:
        detail_columns = (
            f"booking_id, {bad_value} AS bad_value, {other_value} AS other_value"
        )
        return f"if({failure_condition}, struct({literal(name)} AS check_name, {detail_columns}), NULL)"

    has_reversed_dates = f"{read_date('check_out_date')} < {read_date('check_in_date')}"
    check_exprs = [
        build_check(
            "email", f"NOT {looks_like_email('customer_email')}", "customer_email"
        ),
        build_check(
            "negative_amount", f"{read_whole('total_amount')} < 0", "total_amount"
        ),
        build_check(
            "date_order", has_reversed_dates, "check_out_date", "check_in_date"
        ),
    ]
    results_df = bronze.selectExpr(f"inline(array({', '.join(check_exprs)}))")
    return results_df.filter("check_name IS NOT NULL")


def cleanse(bronze: DataFrame, fields: tuple[Field, ...] = FIELDS) -> DataFrame:
    """Cast and standardize bookings, dropping those with unparseable or reversed stay dates.

    Duplicates are kept and currencies are not converted.
    """
    return conform_rows(bronze, fields).filter("check_out_date >= check_in_date")


def unreadable_bookings(bronze: DataFrame) -> DataFrame:
    """Return raw bookings that `cleanse` rejects for an invalid guest count or a missing date."""
    return get_rejected_rows(bronze, FIELDS)
