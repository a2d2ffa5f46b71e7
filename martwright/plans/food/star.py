"""Build the fact table by joining order lines to orders, deliveries and seven dimensions."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from martwright.functions.parsing import is_truthy
from martwright.functions.sql import Sql, first_matching_label, literal
from martwright.operators.calendar import date_key
from martwright.operators.frames import aggregate
from martwright.operators.joins import lookup_join
from martwright.plans.food import feeds
from martwright.plans.food.feeds import Dimension
from martwright.plans.food.hubs import final_attributes, final_hub_rows, final_versions
from martwright.session import run_concurrently
from martwright.sources.archive import Archive


@dataclass(frozen=True)
class DimensionLink:
    """A foreign key ``column`` in the fact table that references a dimension version."""

    role: str
    dimension: Dimension
    column: str

    def targets(self, dimension_df: DataFrame, *columns: Sql) -> DataFrame:
        """Select the dimension's hash key, aliased to the foreign key name, plus ``columns``."""
        return dimension_df.selectExpr(
            f"{self.dimension.hash_key} AS {self.column}", *columns
        )

    def follow(
        self, fact_df: DataFrame, dimension_df: DataFrame, *columns: Sql
    ) -> DataFrame:
        """Join ``columns`` from the referenced dimension version onto each fact row."""
        return lookup_join(fact_df, self.targets(dimension_df, *columns), [self.column])


CUSTOMER = DimensionLink("customer", feeds.DIM_CUSTOMER, "customer_dim_key")
ADDRESS = DimensionLink("address", feeds.DIM_ADDRESS, "customer_address_dim_key")
RESTAURANT = DimensionLink("restaurant", feeds.DIM_RESTAURANT, "restaurant_dim_key")
LOCATION = DimensionLink("location", feeds.DIM_LOCATION, "restaurant_location_dim_key")
MENU = DimensionLink("menu", feeds.DIM_MENU, "menu_dim_key")
AGENT = DimensionLink("agent", feeds.DIM_AGENT, "delivery_agent_dim_key")
LINKS = (CUSTOMER, ADDRESS, RESTAURANT, LOCATION, MENU, AGENT)

FACT_BUSINESS_KEYS = (
    "order_line_id",
    "order_id",
    *(link.dimension.key for link in LINKS),
    "order_date",
)
FACT_DIMENSION_KEYS = (*(link.column for link in LINKS), "order_date_dim_key")
FACT_MEASURES = ("quantity", "price", "subtotal", "delivery_status", "estimated_time")

# Joins a line must match to be included in the fact table, in the order failures are reported.
REQUIRED_JOINS = (
    "order",
    "delivery",
    "customer",
    "primary_address",
    "restaurant",
    "location",
    "menu",
    "agent",
    "date",
)

# Non-key hub columns needed to build the star schema.
LINE_INPUT_COLUMNS = (
    "order_id_fk",
    "menu_id_fk",
    "qty",
    "unit_price_inr",
    "line_total_inr",
)
_HUB_INPUT_COLUMNS = (
    (feeds.ORDER_LINES, LINE_INPUT_COLUMNS),
    (feeds.ORDERS, ("customer_uid_fk", "restaurant_id_fk", "ordered_at")),
    (
        feeds.DELIVERIES,
        ("ship_status", "eta_text", "ship_to_address_id", "delivered_ts", "updated_ts"),
    ),
)


def _add_match_flag(df: DataFrame, join_name: str) -> DataFrame:
    return df.selectExpr("*", f"true AS has_{join_name}")


@dataclass(frozen=True)
class StarSchema:
    """The current hub rows and dimension versions used to build the fact table.

    The date dimension covers every day from the earliest order through ``as_of``, so it needs no
    join: the order date is compared with ``as_of`` and the date key is computed directly.
    """

    lines: DataFrame
    headers: DataFrame
    deliveries: DataFrame
    dimensions: Mapping[str, DataFrame]
    as_of: date

    @classmethod
    def from_archive(
        cls, archive: Archive, as_of: date, links: Collection[DimensionLink] = LINKS
    ) -> StarSchema:
        """Build the star schema from all archived loads as one lazy plan, without writing tables.

        Args:
            links: The dimensions whose versions the caller needs. Omitting a dimension leaves its
                foreign key null but does not change which rows the fact table contains.
        """

        def build_current_dimension(link: DimensionLink) -> DataFrame:
            # A restaurant's location comes from its current SCD2 version, not its latest record.
            build_fn = (
                final_versions if link in (RESTAURANT, *links) else final_attributes
            )
            return build_fn(archive, link.dimension)

        hub_tasks = [
            partial(final_hub_rows, archive, feed, *columns)
            for feed, columns in _HUB_INPUT_COLUMNS
        ]
        dimension_tasks = [partial(build_current_dimension, link) for link in LINKS]
        lines_df, headers_df, deliveries_df, *dimension_dfs = run_concurrently(
            archive.spark, [*hub_tasks, *dimension_tasks]
        )
        dimensions_by_role = {link.role: df for link, df in zip(LINKS, dimension_dfs)}
        return cls(lines_df, headers_df, deliveries_df, dimensions_by_role, as_of)

    def fact(self, *extra_columns: Sql) -> DataFrame:
        """Return one row per order line matching all `REQUIRED_JOINS`, with ``extra_columns``."""
        return self._matched_lines("inner").selectExpr(
            *FACT_BUSINESS_KEYS,
            *FACT_DIMENSION_KEYS,
            *FACT_MEASURES,
            *extra_columns,
            "year(order_date) AS order_year",
        )

    def gaps(self) -> DataFrame:
        """Return lines excluded from the fact table, with the first failed join as ``reason``."""
        reason_expr = first_matching_label(
            {name: f"has_{name} IS NULL" for name in REQUIRED_JOINS}
        )
        return (
            self._matched_lines("left")
            .selectExpr(
                "order_line_id", "order_id", f"{reason_expr} AS reason", "subtotal"
            )
            .filter("reason IS NOT NULL")
        )

    def _matched_lines(self, how: str) -> DataFrame:
        # All lookups except menu are at order grain, so the large lines table needs only two joins.
        lines_df = self.lines.selectExpr(
            "*",
            "order_id_fk AS order_id",
            "menu_id_fk AS menu_id",
            "qty AS quantity",
            "unit_price_inr AS price",
            "line_total_inr AS subtotal",
        )
        lines_df = lookup_join(lines_df, self._keys(MENU), ["menu_id"], how)
        return lookup_join(lines_df, self._matched_orders(how), ["order_id"], how)

    def _matched_orders(self, how: str) -> DataFrame:
        headers_df = self.headers.selectExpr(
            "order_id",
            "customer_uid_fk AS customer_id",
            "restaurant_id_fk AS restaurant_id",
            "ordered_at",
            "date(ordered_at) AS order_date",
        ).selectExpr(
            "*",
            f"{date_key('order_date')} AS order_date_dim_key",
            f"if(order_date <= {literal(self.as_of)}, true, NULL) AS has_date",
        )
        if how == "inner":
            headers_df = headers_df.filter("has_date")
        customers_df = self._keys(CUSTOMER).join(
            self._primary_addresses(), "customer_id", how
        )
        restaurants_df = self._keys(RESTAURANT, "location_id_fk AS location_id")
        restaurants_df = lookup_join(
            restaurants_df, self._keys(LOCATION), ["location_id"], how
        )

        deliveries_df = self._latest_deliveries().hint("merge")
        orders_df = _add_match_flag(headers_df, "order").join(
            deliveries_df, "order_id", how
        )
        orders_df = lookup_join(orders_df, restaurants_df, ["restaurant_id"], how)
        orders_df = lookup_join(
            orders_df, self._keys(AGENT), ["delivery_agent_id"], how
        )
        return lookup_join(orders_df, customers_df, ["customer_id"], how)

    def _keys(self, link: DimensionLink, *columns: Sql) -> DataFrame:
        lookup_df = link.targets(
            self.dimensions[link.role], link.dimension.key, *columns
        )
        return _add_match_flag(lookup_df, link.role)

    def _primary_addresses(self) -> DataFrame:
        """Return one primary address per customer, choosing the lowest address ID."""
        primary_addresses_df = self.dimensions[ADDRESS.role].filter(
            is_truthy("is_primary")
        )
        deduplicated_df = aggregate(
            primary_addresses_df,
            ["customer_uid_fk AS customer_id"],
            "min(address_id) AS address_id",
            f"min_by({ADDRESS.dimension.hash_key}, address_id) AS {ADDRESS.column}",
        )
        return _add_match_flag(deduplicated_df, "primary_address")

    def _latest_deliveries(self) -> DataFrame:
        """Return the most recently updated delivery for each order."""
        column_mapping = {
            "delivery_agent_id": "rider_id_fk",
            "delivery_status": "ship_status",
            "estimated_time": "eta_text",
            "delivered_ts": "delivered_ts",
        }
        # One aggregate per column lets Catalyst prune unused columns and skip parsing them.
        sort_key = "struct(updated_ts, delivery_id, rider_id_fk)"
        agg_exprs = [
            f"max_by({source}, {sort_key}) AS {alias}"
            for alias, source in column_mapping.items()
        ]
        latest_df = aggregate(self.deliveries, ["order_id_fk AS order_id"], *agg_exprs)
        return _add_match_flag(latest_df, "delivery")
