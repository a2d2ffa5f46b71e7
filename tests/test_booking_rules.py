"""Row-level tests for the hotel and rental business rules, using synthetic data."""

from datetime import date
from decimal import Decimal

import pytest

from martwright.plans.hotel import bookings
from martwright.plans.rental import models as rental
from tests.support import to_multiset

VALID_BOOKING = dict.fromkeys(bookings.LAYOUT.fields) | {
    "customer_email": "ada@mail.test",
    "check_in_date": "2024-01-05",
    "check_out_date": "1/5/2024",
}


@pytest.fixture
def bronze(frame):
    """Factory that builds a raw booking from valid defaults and the given field overrides."""
    return lambda **overrides: frame(
        bookings.LAYOUT.schema, tuple((VALID_BOOKING | overrides).values())
    )


@pytest.mark.parametrize(
    "fields, kept, quarantined, findings",
    [
        ({}, 1, 0, []),
        ({"check_out_date": "4-Jan-2024"}, 0, 0, ["date_order"]),
        ({"check_in_date": "soon"}, 0, 1, []),
        ({"num_guests": "two"}, 0, 1, []),
        ({"total_amount": "-0.40"}, 1, 0, []),
        (
            {"total_amount": "-0.50", "customer_email": None},
            1,
            0,
            ["email", "negative_amount"],
        ),
    ],
)
def test_routes_raw_bookings_to_clean_quarantine_and_audit_outputs(
    bronze, fields, kept, quarantined, findings
):
    raw_df = bronze(**fields)
    assert bookings.cleanse(raw_df).count() == kept
    assert bookings.unreadable_bookings(raw_df).count() == quarantined
    assert to_multiset(bookings.audit(raw_df), "check_name") == to_multiset(
        zip(findings)
    )


@pytest.mark.parametrize("places, amount", [(0, 121.0), (2, 120.5)])
def test_cleanse_converts_amounts_to_rounded_absolute_values(bronze, places, amount):
    clean_df = bookings.cleanse(
        bronze(total_amount="-120.50"), bookings.make_booking_fields(places)
    )
    assert to_multiset(clean_df, "check_out_date", "total_amount") == to_multiset(
        [(date(2024, 1, 5), amount)]
    )


def test_nightly_price_is_rounded_before_banding(frame):
    expected_bands = {
        Decimal("99.49"): "low",
        Decimal("99.50"): "medium",
        200: "high",
        None: "high",
    }
    listings_df = frame(
        "listing_id bigint, price_per_night decimal(12,2)", *enumerate(expected_bands)
    )
    other_columns = [*rental.LISTING.columns[1:-1], "created_at", "row_no"]
    silver_df = rental.LISTING.silver(
        listings_df.selectExpr("*", *(f"1 AS {name}" for name in other_columns))
    )
    assert to_multiset(
        silver_df, "price_per_night", "price_per_night_tag"
    ) == to_multiset(expected_bands.items())


@pytest.mark.parametrize("flag, nights", [(1, [2]), (2, [1]), (0, [1])])
def test_flag_selects_multi_night_or_single_night_stays(frame, flag, nights):
    stays_df = frame(
        "nights_booked int, other int", *((n, 0) for n in (None, -1, 0, 1, 2))
    )
    assert to_multiset(
        rental.filter_stays_by_length(stays_df, flag, ["nights_booked"])
    ) == to_multiset(zip(nights))
