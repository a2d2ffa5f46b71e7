"""Definitions of the food warehouse's nine feeds and six dimensions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from martwright.functions import parsing
from martwright.functions.hashing import hash_key
from martwright.functions.parsing import (
    read_boolean,
    read_iso_date,
    read_time,
    read_trimmed,
    read_whole,
)
from martwright.functions.sql import Sql
from martwright.operators.constraints import Field, conform_rows, screened
from martwright.operators.governance import EMAIL_MASK, PHONE_MASK
from martwright.plans.food.geography import GEOGRAPHY_COLUMNS, add_geography
from martwright.sources.archive import Archive, Source
from martwright.sources.csv_files import CsvLayout
from martwright.sources.landing import FILE_LINEAGE_COLUMNS

# Strings that represent null in the feeds.
NULL_TOKENS = ("", "NULL", r"\N")

_INGESTION_COLUMNS = (*FILE_LINEAGE_COLUMNS, "ingested_at", "row_no")


@dataclass(frozen=True)
class Feed:
    """A CSV feed and the hub table that holds the latest state for each key.

    Attributes:
        fields: Field definitions, in CSV column order.
        fixed: Insert-only hub columns, which are never updated.
        compare: Change detection columns. If set, a hub row is updated only when one differs.
        tags: Sensitivity tags by hub column.
        enrich: Adds derived columns to the typed rows.
    """

    name: str
    source: Source
    fields: Sequence[Field]
    keys: Sequence[str]
    sequence_key: str
    fixed: Sequence[str] = ()
    compare: Sequence[str] = ()
    tags: Mapping[str, str] = field(default_factory=dict)
    enrich: Callable[[DataFrame], DataFrame] | None = None

    def layout(self, numbered: bool = False) -> CsvLayout:
        """Return the CSV layout, with a trailing ``row_no`` column if ``numbered`` is true."""
        row_number_columns = ["row_no"] if numbered else []
        return CsvLayout(
            [*(column.raw for column in self.fields), *row_number_columns], NULL_TOKENS
        )

    def landed(self, archive: Archive) -> DataFrame:
        """Read the feed's archived rows with the landing table schema."""
        return archive.read(self.source).selectExpr(
            *self.layout().values(),
            "row_no",
            "src_file",
            "loaded_at AS src_file_ts",
            f"hex({hash_key('src_file', 'loaded_at')}) AS src_file_key",
            "loaded_at AS ingested_at",
        )

    def accepted(self, landing_df: DataFrame) -> DataFrame:
        """Return the valid rows, typed and enriched, with lineage and ingestion order columns."""
        return self._enriched(
            conform_rows(landing_df, self.fields, keep=_INGESTION_COLUMNS)
        )

    @contextmanager
    def screened(self, landing_df: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the `accepted` and rejected rows for use by all jobs in the ``with`` block."""
        with screened(landing_df, self.fields, keep=_INGESTION_COLUMNS) as (
            typed_df,
            rejected_df,
        ):
            yield self._enriched(typed_df), rejected_df

    def _enriched(self, typed_df: DataFrame) -> DataFrame:
        return self.enrich(typed_df) if self.enrich else typed_df


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 dimension that tracks the history of a hub's business attributes.

    Attributes:
        key: The business key column, as named in the dimension.
        hash_key: The surrogate key column that identifies a version.
        renames: Mapping from hub to dimension column names, where they differ.
        masks: Masks applied to sensitive attributes on read.
    """

    name: str
    feed: Feed
    key: str
    hash_key: str
    attributes: Sequence[str]
    renames: Mapping[str, str] = field(default_factory=dict)
    masks: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[Sql]:
        """Select expressions that alias the hub key and attributes to their dimension names."""
        names = (*self.feed.keys, *self.attributes)
        return [f"{name} AS {self.renames.get(name, name)}" for name in names]

    def images(self, hub_df: DataFrame, timestamp_column: str) -> DataFrame:
        """Select the hub key and attributes, with ``timestamp_column`` as the effective start."""
        return hub_df.selectExpr(*self.columns, f"{timestamp_column} AS eff_start_ts")

    def keyed(self, versions_df: DataFrame) -> DataFrame:
        """Add each version's hash key as the first column."""
        return versions_df.selectExpr(
            f"{hash_key(self.key, 'eff_start_ts')} AS {self.hash_key}", "*"
        )


def _make_decimal_reader(precision: int, scale: int) -> parsing.Parser:
    return partial(parsing.read_decimal, precision=precision, scale=scale)


def _make_timestamp_reader(form: str) -> parsing.Parser:
    return partial(read_time, form=form)


def _make_audit_fields(parser: parsing.Parser = read_time) -> tuple[Field, Field]:
    """Return the trailing created and modified timestamp fields of a record."""
    return Field("createddate", "created_ts", parser), Field(
        "modifieddate", "updated_ts", parser
    )


def _get_attribute_columns(feed: Feed) -> list[str]:
    """Return the feed's column names, excluding the leading key and trailing audit timestamps."""
    return [column.name for column in feed.fields[1:-2]]


_LOCATION_ATTRIBUTES = ("city", "state", *GEOGRAPHY_COLUMNS, "postal_code", "is_active")

LOCATIONS = Feed(
    name="location",
    source=Source("food_masters", "location"),
    fields=(
        Field("locationid", "location_id", read_whole, required=True),
        Field("city", "city", read_trimmed, required=True),
        Field("state", "state", read_trimmed, required=True),
        Field("zipcode", "postal_code", read_trimmed, required=True),
        Field("activeflag", "is_active", read_trimmed, required=True),
        Field(
            "createddate",
            "row_effective_ts",
            _make_timestamp_reader(parsing.SQL_SECONDS),
            required=True,
        ),
        Field(
            "modifieddate",
            "row_updated_ts",
            _make_timestamp_reader(parsing.SQL_SECONDS),
            strict=True,
        ),
    ),
    keys=("location_id",),
    sequence_key="location_sk",
    fixed=("row_effective_ts",),
    compare=(*_LOCATION_ATTRIBUTES, "row_updated_ts"),
    enrich=add_geography,
)

RESTAURANTS = Feed(
    name="restaurant",
    source=Source("food_masters", "restaurant"),
    fields=(
        Field("restaurantid", "restaurant_id", read_whole, required=True),
        Field("name", "brand_name", required=True),
        Field("cuisinetype", "cuisine_family"),
        Field("pricing_for_2", "price_for_two_inr", _make_decimal_reader(12, 2)),
        Field("restaurant_phone", "contact_phone"),
        Field("operatinghours", "hours_text"),
        Field("locationid", "location_id_fk", read_whole),
        Field("activeflag", "is_active"),
        Field("openstatus", "open_state"),
        Field("locality", "neighborhood"),
        Field("restaurant_address", "full_address"),
        Field("latitude", "lat", _make_decimal_reader(10, 6)),
        Field("longitude", "lon", _make_decimal_reader(10, 6)),
        *_make_audit_fields(_make_timestamp_reader(parsing.SQL_NANOS)),
    ),
    keys=("restaurant_id",),
    sequence_key="restaurant_sk",
    tags={"contact_phone": "SENSITIVE"},
)

CUSTOMERS = Feed(
    name="customer",
    source=Source("food_masters", "customer"),
    fields=(
        Field("customerid", "customer_uid", read_trimmed, required=True),
        Field("name", "full_name", read_trimmed, required=True),
        Field("mobile", "phone", read_trimmed),
        Field("email", "email_addr", read_trimmed),
        Field("loginbyusing", "auth_channel", read_trimmed),
        Field("gender", "gender_code", read_trimmed),
        Field("dob", "birth_date", read_iso_date),
        Field("anniversary", "anniversary_date", read_iso_date),
        Field("preferences", "prefs_text", read_trimmed),
        *_make_audit_fields(_make_timestamp_reader(parsing.ISO_MICROS)),
    ),
    keys=("customer_uid",),
    sequence_key="customer_sk",
    tags={
        "phone": "PII",
        "email_addr": "EMAIL",
        "gender_code": "PII",
        "birth_date": "PII",
    },
)

ADDRESSES = Feed(
    name="customer-address",
    source=Source("food_masters", "customer-address"),
    fields=(
        Field("addressid", "address_id", read_whole, required=True),
        Field("customerid", "customer_uid_fk", read_trimmed, required=True),
        Field("flatno", "flat_no"),
        Field("houseno", "house_no"),
        Field("floorno", "floor_label"),
        Field("building", "tower_block"),
        Field("landmark", "near_landmark"),
        Field("locality", "area_locality"),
        Field("city", "city_name"),
        Field("state", "state_name"),
        Field("pincode", "postal_code"),
        Field("coordinates", "geo_coords"),
        Field("primaryflag", "is_primary"),
        Field("addresstype", "address_kind"),
        *_make_audit_fields(_make_timestamp_reader(parsing.ISO_SECONDS)),
    ),
    keys=("address_id",),
    sequence_key="address_sk",
)

MENUS = Feed(
    name="menu",
    source=Source("food_masters", "menu"),
    fields=(
        Field("menuid", "menu_id", read_whole, required=True),
        Field("restaurantid", "restaurant_id_fk", read_whole, required=True),
        Field("itemname", "dish_title", read_trimmed, required=True),
        Field("description", "dish_blurb", read_trimmed),
        Field("price", "list_price_inr", _make_decimal_reader(12, 2), required=True),
        Field("category", "menu_section", read_trimmed),
        Field("availability", "is_offered", read_boolean),
        Field("itemtype", "diet_tag", read_trimmed),
        *_make_audit_fields(),
    ),
    keys=("menu_id",),
    sequence_key="menu_sk",
)

AGENTS = Feed(
    name="delivery-agent",
    source=Source("food_masters", "delivery-agent"),
    fields=(
        Field("deliveryagentid", "rider_id", read_whole, required=True),
        Field("name", "rider_name", read_trimmed, required=True),
        Field("phone", "rider_phone", read_trimmed, required=True),
        Field("vehicletype", "vehicle_class", read_trimmed, required=True),
        Field("locationid", "home_location_id", read_whole),
        Field("status", "rider_state", read_trimmed),
        Field("gender", "gender_code", read_trimmed),
        Field("rating", "avg_rating", _make_decimal_reader(4, 2)),
        *_make_audit_fields(),
    ),
    keys=("rider_id",),
    sequence_key="rider_sk",
)

DELIVERIES = Feed(
    name="delivery",
    source=Source("food_deliveries"),
    fields=(
        Field("deliveryid", "delivery_id", read_whole, required=True),
        Field("orderid", "order_id_fk", read_whole, required=True),
        Field("deliveryagentid", "rider_id_fk", read_whole, required=True),
        Field("deliverystatus", "ship_status", read_trimmed),
        Field("estimatedtime", "eta_text", read_trimmed),
        Field("addressid", "ship_to_address_id", read_whole, required=True),
        Field("deliverydate", "delivered_ts", read_time),
        *_make_audit_fields(),
    ),
    keys=("delivery_id", "order_id_fk", "rider_id_fk"),
    sequence_key="delivery_sk",
)

ORDERS = Feed(
    name="orders",
    source=Source("food_orders"),
    fields=(
        Field("orderid", "order_id", read_whole, required=True),
        Field("customerid", "customer_uid_fk", read_trimmed),
        Field("restaurantid", "restaurant_id_fk", read_whole),
        Field("orderdate", "ordered_at", read_time),
        Field("totalamount", "order_total_inr", _make_decimal_reader(14, 2)),
        Field("status", "lifecycle_status", read_trimmed),
        Field("paymentmethod", "pay_instrument", read_trimmed),
        *_make_audit_fields(parsing.read_utc_time),
    ),
    keys=("order_id",),
    sequence_key="order_sk",
    fixed=("customer_uid_fk", "restaurant_id_fk", "ordered_at", "created_ts"),
)

ORDER_LINES = Feed(
    name="order-items",
    source=Source("food_order_items"),
    fields=(
        Field("orderitemid", "order_line_id", read_whole, required=True),
        Field("orderid", "order_id_fk", read_whole, required=True),
        Field("menuid", "menu_id_fk", read_whole, required=True),
        Field("quantity", "qty", _make_decimal_reader(12, 2)),
        Field("price", "unit_price_inr", _make_decimal_reader(12, 2)),
        Field("subtotal", "line_total_inr", _make_decimal_reader(14, 2)),
        *_make_audit_fields(),
    ),
    keys=("order_line_id",),
    sequence_key="order_line_sk",
    fixed=("order_id_fk", "menu_id_fk"),
)

FEEDS = (
    ORDER_LINES,
    ORDERS,
    DELIVERIES,
    LOCATIONS,
    RESTAURANTS,
    CUSTOMERS,
    ADDRESSES,
    MENUS,
    AGENTS,
)

DIM_LOCATION = Dimension(
    "food_dim_location", LOCATIONS, "location_id", "location_hk", _LOCATION_ATTRIBUTES
)
DIM_RESTAURANT = Dimension(
    "food_dim_restaurant",
    RESTAURANTS,
    "restaurant_id",
    "restaurant_hk",
    _get_attribute_columns(RESTAURANTS),
    masks={"contact_phone": PHONE_MASK},
)
DIM_CUSTOMER = Dimension(
    "food_dim_customer",
    CUSTOMERS,
    "customer_id",
    "customer_hk",
    _get_attribute_columns(CUSTOMERS),
    renames={"customer_uid": "customer_id"},
    masks={"phone": PHONE_MASK, "email_addr": EMAIL_MASK},
)
DIM_ADDRESS = Dimension(
    "food_dim_address",
    ADDRESSES,
    "address_id",
    "address_hk",
    _get_attribute_columns(ADDRESSES),
)
DIM_MENU = Dimension(
    "food_dim_menu", MENUS, "menu_id", "menu_dim_hk", _get_attribute_columns(MENUS)
)
DIM_AGENT = Dimension(
    "food_dim_agent",
    AGENTS,
    "delivery_agent_id",
    "delivery_agent_hk",
    _get_attribute_columns(AGENTS),
    renames={"rider_id": "delivery_agent_id", "home_location_id": "location_id_fk"},
)

DIMENSIONS = (
    DIM_LOCATION,
    DIM_RESTAURANT,
    DIM_CUSTOMER,
    DIM_ADDRESS,
    DIM_MENU,
    DIM_AGENT,
)
