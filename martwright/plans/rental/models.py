"""Rental warehouse models, from the silver layer to the fact table, and their analytical queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from martwright.functions.numbers import bucketize
from martwright.operators.frames import aggregate
from martwright.operators.history import join_as_of
from martwright.operators.incremental import HighWaterMark
from martwright.operators.joins import JoinSpec, lookup_join, build_wide_table
from martwright.operators.merge import get_latest_per_key
from martwright.operators.quality import WARN, Check, ModelChecks
from martwright.sources.archive import Archive, Source

CREATED_AT_HIGH_WATER_MARK = HighWaterMark("created_at", floor=datetime(1900, 1, 1))

# Sentinel end timestamp for the current version of a snapshot record.
OPEN_END_TIMESTAMP = datetime(9999, 12, 31)

# Band thresholds for rounded nightly prices and for response rates (in percent).
PRICE_BANDS = {"low": "< 100", "medium": "< 200"}
TOP_PRICE_BAND = "high"
RESPONSE_BANDS = {"VERY GOOD": "> 95", "GOOD": "> 80", "FAIR": "> 60"}
BOTTOM_RESPONSE_BAND = "POOR"

MINIMUM_BOOKING_AMOUNT = 200

_STAY_BASE_COLUMNS = ("booking_id", "listing_id", "booking_date")
_FEE_COLUMNS = ("service_fee", "cleaning_fee")
_PROPERTY_COLUMNS = ("property_type", "room_type", "city", "country")
_CAPACITY_COLUMNS = ("accommodates", "bedrooms", "bathrooms")
_HOST_PROFILE_COLUMNS = ("host_name", "host_since", "is_superhost")


def _transform_bookings(bookings: DataFrame) -> DataFrame:
    total_amount_expr = (
        "cast(nights_booked * booking_amount AS decimal(23, 2)) AS total_amount"
    )
    return bookings.selectExpr(
        *_STAY_BASE_COLUMNS,
        total_amount_expr,
        *_FEE_COLUMNS,
        "booking_status",
        "created_at",
    )


def _transform_listings(listings: DataFrame) -> DataFrame:
    price_band_expr = bucketize("round(price_per_night)", PRICE_BANDS, TOP_PRICE_BAND)
    return listings.selectExpr(
        *LISTING.columns, f"{price_band_expr} AS price_per_night_tag", "created_at"
    )


def _transform_hosts(hosts: DataFrame) -> DataFrame:
    return hosts.selectExpr(
        "host_id",
        "replace(host_name, ' ', '_') AS host_name",
        "host_since",
        "is_superhost",
        "response_rate",
        f"{bucketize('response_rate', RESPONSE_BANDS, BOTTOM_RESPONSE_BAND)} AS response_rate_quality",
        "created_at",
    )


@dataclass(frozen=True)
class Entity:
    """A staged feed in which updated records are resent with a newer ``created_at``.

    Attributes:
        columns: The business columns, starting with the primary key.
        refine: Transforms the latest record for each key into its silver row.
    """

    name: str
    source: Source
    columns: Sequence[str]
    refine: Callable[[DataFrame], DataFrame]

    @property
    def key(self) -> str:
        """The entity's primary key column."""
        return self.columns[0]

    def staged(self, archive: Archive) -> DataFrame:
        """Return all staged records for this feed."""
        source_df = archive.read(self.source)
        return source_df.selectExpr("row_no", "loaded_at", *self.columns, "created_at")

    def final_bronze(self, archive: Archive) -> DataFrame:
        """Compute the bronze table's state after all loads, without materializing it."""
        return CREATED_AT_HIGH_WATER_MARK.kept_rows(self.staged(archive), "loaded_at")

    def silver(self, bronze_df: DataFrame) -> DataFrame:
        """Deduplicate to the latest record per non-null key and apply the silver transformation."""
        valid_df = bronze_df.filter(f"{self.key} IS NOT NULL").drop("loaded_at")
        return self.refine(
            get_latest_per_key(valid_df, [self.key], ["created_at", "row_no"])
        )


BOOKING = Entity(
    "booking",
    Source("rental_bookings"),
    (
        *_STAY_BASE_COLUMNS,
        "nights_booked",
        "booking_amount",
        *_FEE_COLUMNS,
        "booking_status",
    ),
    _transform_bookings,
)
LISTING = Entity(
    "listing",
    Source("rental_masters", "listing"),
    (
        "listing_id",
        "host_id",
        *_PROPERTY_COLUMNS,
        *_CAPACITY_COLUMNS,
        "price_per_night",
    ),
    _transform_listings,
)
HOST = Entity(
    "host",
    Source("rental_masters", "host"),
    ("host_id", *_HOST_PROFILE_COLUMNS, "response_rate"),
    _transform_hosts,
)
ENTITIES = (BOOKING, LISTING, HOST)

WIDE_TABLE_JOINS = (
    JoinSpec(
        LISTING.name,
        keys=["listing_id"],
        columns=[*LISTING.columns[1:], "price_per_night_tag", "listing_created_at"],
        renames={"created_at": "listing_created_at"},
    ),
    JoinSpec(
        HOST.name,
        keys=["host_id"],
        columns=[*HOST.columns[1:], "response_rate_quality", "host_created_at"],
        renames={"created_at": "host_created_at"},
    ),
)


@dataclass(frozen=True)
class Snapshot:
    """An SCD Type 2 snapshot of one entity's wide-table ``attributes``, versioned by source time.

    Attributes:
        path: The join path from bookings to that entity. Each entity has a foreign key to the next.
    """

    name: str
    path: Sequence[Entity]
    attributes: Sequence[str]
    source_time: str

    @property
    def key(self) -> str:
        """The key column of the tracked entity."""
        return self.path[-1].key

    def visible(self, silver_dfs: Mapping[str, DataFrame]) -> DataFrame:
        """Return one row per key in the wide table, using key lookups instead of building it."""
        df = silver_dfs[BOOKING.name]
        for entity in self.path[1:]:
            referenced_keys_df = df.selectExpr(entity.key).distinct().hint("merge")
            df = lookup_join(silver_dfs[entity.name], referenced_keys_df, [entity.key])
        return df.selectExpr(
            self.key, *self.attributes, f"created_at AS {self.source_time}"
        )


DIM_BOOKINGS = Snapshot(
    "rental_dim_bookings", (BOOKING,), ("booking_date", "booking_status"), "created_at"
)
DIM_HOSTS = Snapshot(
    "rental_dim_hosts",
    ENTITIES,
    (*_HOST_PROFILE_COLUMNS, "response_rate_quality"),
    "host_created_at",
)
DIM_LISTINGS = Snapshot(
    "rental_dim_listings",
    (BOOKING, LISTING),
    (*_PROPERTY_COLUMNS, "price_per_night_tag"),
    "listing_created_at",
)
SNAPSHOTS = (DIM_BOOKINGS, DIM_HOSTS, DIM_LISTINGS)


def get_source_tables(archive: Archive) -> list[DataFrame]:
    """Return the staging tables. The warehouse runs once for each load in any of them."""
    return [
        archive.table(name)
        for name in sorted({entity.source.table for entity in ENTITIES})
    ]


def wide(silver_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Left join each silver booking to its listing and that listing's host.

    Listings and hosts grow with bookings, so a sort-merge join is used instead of a broadcast,
    regardless of their compressed size.
    """
    lookup_dfs = {
        spec.table: silver_dfs[spec.table].hint("merge") for spec in WIDE_TABLE_JOINS
    }
    return build_wide_table(silver_dfs[BOOKING.name], lookup_dfs, WIDE_TABLE_JOINS)


def fact(wide_df: DataFrame) -> DataFrame:
    """Build the fact table, with three keys and eight measures per booking.

    The keys link a booking to the single current version of its listing and host. Joining those
    dimensions would add no columns and filter out no bookings, so the joins are skipped.
    """
    measures = (
        "total_amount",
        *_FEE_COLUMNS,
        *_CAPACITY_COLUMNS,
        "price_per_night",
        "response_rate",
    )
    return wide_df.selectExpr(BOOKING.key, LISTING.key, HOST.key, *measures)


def build_booking_amount_check(
    staged_df: DataFrame, min_amount: float = MINIMUM_BOOKING_AMOUNT
) -> Check:
    """Build a warning-level check for staged bookings with a suspiciously low nightly amount."""
    return ModelChecks(BOOKING.source.table, staged_df, WARN).at_least(
        "booking_amount", min_amount
    )


def filter_stays_by_length(
    bronze_df: DataFrame, flag: int, columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` from multi-night stays if ``flag`` is 1, otherwise from one-night stays."""
    return bronze_df.filter(
        "nights_booked > 1" if flag == 1 else "nights_booked = 1"
    ).select(*columns)


def compute_revenue_by_segment(wide_df: DataFrame) -> DataFrame:
    """Aggregate bookings, listings, revenue and fees by location, price band and response quality."""
    return aggregate(
        wide_df,
        ["country", "city", "price_per_night_tag", "response_rate_quality"],
        "count(*) AS bookings",
        "count(DISTINCT listing_id) AS listings",
        "sum(total_amount) AS stay_revenue",
        "sum(service_fee) AS service_fees",
        "sum(cleaning_fee) AS cleaning_fees",
    )


def join_as_of_and_current_price_bands(
    bookings: DataFrame, listing_history: DataFrame
) -> DataFrame:
    """Join each booking to its listing's price band as of ``created_at`` and to the current band."""
    price_bands = listing_history.drop(*_PROPERTY_COLUMNS)
    return join_as_of(bookings, price_bands, [LISTING.key], "created_at").selectExpr(
        BOOKING.key,
        LISTING.key,
        "created_at",
        "in_force.valid_from AS valid_from",
        "in_force.price_per_night_tag AS tag_then",
        "newest.price_per_night_tag AS tag_now",
    )
