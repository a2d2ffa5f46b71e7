from datetime import date, datetime
from decimal import Decimal

import pytest

from martwright.functions import parsing
from martwright.functions.times import from_epoch


def test_integer_parsing_rounds_and_returns_null_for_invalid_input(evaluate):
    expected = {
        "7": 7,
        "007": 7,
        " 7 ": 7,
        "7.0": 7,
        "+7.": 7,
        "2.5": 3,
        "-2.5": -3,
        "-0.4": 0,
        "1e3": 1000,
        "0e99": 0,
        "1e-999999999": 0,
        "1e999999999": None,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        **dict.fromkeys(
            ["7\t", "\n7", "7\x7f", "1 2", "1,250", "12x", "٣", "1٣1", "", ".", None]
        ),
    }
    assert evaluate(parsing.read_whole("x"), expected) == expected


def test_decimals_round_half_away_from_zero_and_overflow_to_null(evaluate):
    expected = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        " .5 ": Decimal("0.50"),
        "99.994": Decimal("99.99"),
        "125E-2": Decimal("1.25"),
        **dict.fromkeys(["99.995", "NaN", "1e", "--", "1.2.3"]),
    }
    assert evaluate(parsing.read_decimal("x", 4, 2), expected) == expected


def test_date_parsing_accepts_three_formats(evaluate):
    expected = {
        **dict.fromkeys(
            [" 2024-02-09", "2/9/2024", "02/09/2024 ", "9-fEB-2024"], date(2024, 2, 9)
        ),
        **dict.fromkeys(
            ["2023-02-29", "2/30/2024", "0000-01-01", "1-Jan-0000", "9-Foo-2024"]
        ),
        **dict.fromkeys(
            ["2024", "2024-2-9", "2024-02-09 00:00:00", "9-February-2024", None]
        ),
    }
    assert evaluate(parsing.read_date("x"), expected) == expected
    assert evaluate(parsing.read_iso_date("x"), ["2/9/2024"]) == {"2/9/2024": None}


def test_timestamp_parsing_ignores_offset_and_truncates_to_microseconds(evaluate):
    expected = {
        " 2024-03-10 ": datetime(2024, 3, 10),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:00.999999999+23:59": datetime(2024, 3, 10, 2, 30, 0, 999999),
        **dict.fromkeys(
            ["2024-03-10 24:00:00", "2024-03-10 02:30:60", "2024-03-10 02:30"]
        ),
        **dict.fromkeys(
            ["2024-03-10Z", "0000-01-01", "2024-03-10 02:30:00+24:00", None]
        ),
    }
    assert evaluate(parsing.read_time("x"), expected) == expected


@pytest.mark.parametrize(
    "form, accepted, refused",
    [
        (parsing.SQL_SECONDS, "2024-01-02 03:04:05", "2024-01-02 03:04:05.1"),
        (parsing.SQL_NANOS, "2024-01-02 03:04:05.000000009", "2024-01-02T03:04:05"),
        (parsing.ISO_SECONDS, "2024-01-02T03:04:05", "2024-01-02T03:04:05Z"),
        (
            parsing.ISO_MICROS,
            "2024-01-02T03:04:05.000000",
            "2024-01-02T03:04:05.0000000",
        ),
    ],
)
def test_timestamp_parsing_accepts_only_the_given_format(
    evaluate, form, accepted, refused
):
    expected = {
        accepted: datetime(2024, 1, 2, 3, 4, 5),
        refused: None,
        "2024-01-02": None,
    }
    assert evaluate(parsing.read_time("x", form), expected) == expected


def test_utc_timestamp_parsing_applies_offset(evaluate):
    expected = {
        "2024-01-01 05:00:00+05:30 ": datetime(2023, 12, 31, 23, 30),
        "2024-01-01T05:00:00.5-00:45": datetime(2024, 1, 1, 5, 45, 0, 500_000),
        "2024-01-01 05:00:00Z": datetime(2024, 1, 1, 5),
        "2024-01-01": datetime(2024, 1, 1),
        "0001-01-01 00:00:00+01:00": None,
    }
    assert evaluate(parsing.read_utc_time("x"), expected) == expected


def test_out_of_range_epoch_seconds_are_null(evaluate):
    expected = {
        0: datetime(1970, 1, 1),
        -62135596800: datetime.min,
        253402300799: datetime.max.replace(microsecond=0),
        **dict.fromkeys([-62135596801, 253402300800, 2**63 - 1, None]),
    }
    assert evaluate(from_epoch("x"), expected, "bigint") == expected


def test_read_boolean_is_nullable_and_is_truthy_is_not(evaluate):
    booleans = {" True ": True, "FALSE": False, "yes": None, "1": None, None: None}
    assert evaluate(parsing.read_boolean("x"), booleans) == booleans
    flags = {
        " y ": True,
        "Yes": True,
        "1": True,
        "true": True,
        "yess": False,
        None: False,
    }
    assert evaluate(parsing.is_truthy("x"), flags) == flags


def test_null_tokens_match_exactly(evaluate):
    expected = {"": None, "\\N": None, " \\N": " \\N", "N": "N"}
    assert evaluate(parsing.null_if_token("x", ["", "\\N"]), expected) == expected


def test_strict_parsing_allows_null_and_raises_on_invalid_input(evaluate):
    strict_expr = parsing.parse_or_fail("x", parsing.read_whole)
    assert evaluate(strict_expr, ["2.0", None]) == {"2.0": 2, None: None}
    with pytest.raises(Exception, match="unreadable value: 12x"):
        evaluate(strict_expr, ["12x"])
