"""Referential integrity, reconciliation and constraint checks for the food feeds."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from martwright.functions.sql import first_matching_label, literal
from martwright.operators.constraints import (
    conform_rows,
    is_rejected,
    get_rejected_rows,
)
from martwright.operators.frames import aggregate, union_with_label
from martwright.operators.quality import find_orphans
from martwright.plans.food.feeds import DIM_RESTAURANT, RESTAURANTS, Feed
from martwright.plans.food.star import LINKS, StarSchema
from martwright.sources.landing import FILE_LINEAGE_COLUMNS
from martwright.sources.tables import Table, batch_at

# Foreign key columns of each child table, keyed by the parent table they reference.
FOREIGN_KEYS = {
    "line": {"order": "order_id_fk", "menu": "menu_id_fk"},
    "order": {"customer": "customer_uid_fk", "restaurant": "restaurant_id_fk"},
    "delivery": {
        "order": "order_id_fk",
        "agent": "rider_id_fk",
        "address": "ship_to_address_id",
    },
    "restaurant": {"location": "location_id_fk"},
}

# Maximum length of each restaurant text field, in code points.
RESTAURANT_LENGTH_LIMITS = {
    "name": 120,
    "cuisinetype": 80,
    "restaurant_phone": 20,
    "operatinghours": 200,
    "activeflag": 10,
    "openstatus": 20,
    "locality": 120,
    "restaurant_address": 500,
}

STRICT_RESTAURANT_FIELDS = tuple(
    replace(
        field,
        strict=field.name in DIM_RESTAURANT.attributes,
        max_length=RESTAURANT_LENGTH_LIMITS.get(field.raw),
    )
    for field in RESTAURANTS.fields
)


def count_rejections(feed: Feed, landing_df: DataFrame) -> DataFrame:
    """Count the total ``records`` and the ``rejected`` records in each load."""
    rejected_count = f"count_if({is_rejected(feed.fields)}) AS rejected"
    return aggregate(landing_df, ["ingested_at"], "count(*) AS records", rejected_count)


def find_foreign_key_violations(star: StarSchema) -> DataFrame:
    """Return one row per child record and non-null foreign key that has no matching parent."""
    tables = {
        "line": (star.lines, "order_line_id"),
        "order": (star.headers, "order_id"),
        "delivery": (star.deliveries, "delivery_id"),
        **{
            link.role: (star.dimensions[link.role], link.dimension.key)
            for link in LINKS
        },
    }

    def find_violations(child: str, parent: str, column: str) -> DataFrame:
        child_df, child_key = tables[child]
        orphans_df = find_orphans(child_df, column, *tables[parent])
        return orphans_df.selectExpr(
            f"{child_key} AS child_id", f"string({column}) AS from_field"
        )

    return union_with_label(
        "relationship",
        {
            f"{child}_{parent}": find_violations(child, parent, column)
            for child, parents in FOREIGN_KEYS.items()
            for parent, column in parents.items()
        },
    )


def reconcile_orders(headers_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return orders missing a header, lines or amounts, or with unequal totals, and the ``issue``."""
    header_totals_df = headers_df.selectExpr(
        "order_id", "order_total_inr AS header_total", "true AS declared"
    )
    line_totals_df = aggregate(
        lines_df,
        ["order_id_fk AS order_id"],
        "sum(line_total_inr) AS lines_total",
        "count(*) AS line_count",
        "bool_or(line_total_inr IS NULL) AS lacks_amount",
    )
    issue_conditions = {
        "no_header": "declared IS NULL",
        "no_lines": "line_count IS NULL",
        "missing_amount": "header_total IS NULL OR lacks_amount",
        "mismatch": "header_total <> lines_total",
    }
    return (
        header_totals_df.join(line_totals_df, "order_id", "full")
        .selectExpr(
            "order_id",
            f"{first_matching_label(issue_conditions)} AS issue",
            "header_total",
            "lines_total",
            "coalesce(line_count, 0) AS line_count",
            "header_total - lines_total AS difference",
        )
        .filter("issue IS NOT NULL")
    )


def insert_valid_restaurants(
    table: Table, landing_df: DataFrame, load_ts: datetime
) -> DataFrame:
    """Append the restaurants that meet every constraint, and return the violations of the rest."""
    defaults = {"refined_at": literal(load_ts)}
    table.append(
        batch_at(load_ts),
        conform_rows(
            landing_df, STRICT_RESTAURANT_FIELDS, FILE_LINEAGE_COLUMNS, defaults
        ),
    )
    rejected_df = get_rejected_rows(landing_df, STRICT_RESTAURANT_FIELDS)
    return rejected_df.selectExpr("row_no", "inline(violations)")
