import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest

from martwright.functions import hashing, numbers, sql, text
from martwright.plans.rental import models as rental


@pytest.mark.parametrize(
    "value",
    ['it\'s \\ "odd"\n', "${spark.app.name}", "", 3, -1.5e-9, True, None]
    + [date(1, 1, 1), datetime(2025, 3, 9, 2, 30, 0, 1)],
)
def test_sql_literals_round_trip(spark, value):
    assert spark.range(1).selectExpr(sql.literal(value)).first()[0] == value


def test_quoted_identifiers_support_special_characters(spark):
    name = "a `b`.c"
    assert spark.range(1).toDF(name).selectExpr(sql.quoted(name)).columns == [name]


def test_title_case_capitalizes_after_punctuation_except_apostrophes(evaluate):
    expected = {
        " sci-fi (the) o'er ": "Sci-Fi (The) O'er",
        "80S  ÉTÉ\tx": "80s  Été\tX",
        '"a"\\b=c': '"A"\\B=c',
        "": "",
        None: None,
    }
    assert evaluate(text.title_case("x"), expected) == expected


def test_split_keeps_empty_items(evaluate):
    expected = {"a||b |": ["a", "", "b ", ""], "": [""], None: None}
    assert evaluate(text.split_on("x", "|"), expected) == expected


def test_clean_email_requires_dot_after_at_sign(evaluate):
    # The email addresses are synthetic test data.
    expected = {
        " Ada@Mail.Test ": "ada@mail.test",
        "@.": "@.",
        "a.b@c": None,
        None: None,
    }
    assert evaluate(text.clean_email("x"), expected) == expected


def test_fix_spelling_is_case_insensitive_and_does_not_trim(evaluate):
    expected = {"OOPS": "Fine", "oops ": "oops ", "Other": "Other", None: None}
    assert evaluate(text.fix_spelling("x", {"oops": "Fine"}), expected) == expected


def test_bucketize_assigns_null_to_default_band(evaluate):
    expected = {96: "VERY GOOD", 95: "GOOD", 80: "FAIR", 60: "POOR", None: "POOR"}
    band_expr = numbers.bucketize(
        "x", rental.RESPONSE_BANDS, rental.BOTTOM_RESPONSE_BAND
    )
    assert evaluate(band_expr, expected, "int") == expected


def test_safe_ratio_rounds_half_away_from_zero_and_returns_null_for_zero_divisor(
    evaluate,
):
    expected = {8: Decimal("0.13"), -8: Decimal("-0.13"), 0: None}
    assert evaluate(numbers.safe_ratio("1.00", "x"), expected, "bigint") == expected


def test_format_currency_rounds_half_to_even(evaluate):
    expected = {
        Decimal("1234.25"): "INR 1,234.2",
        Decimal("0.35"): "INR 0.4",
        None: None,
    }
    assert (
        evaluate(numbers.format_currency("x", "INR"), expected, "decimal(9,2)")
        == expected
    )


def test_hash_keys_respect_column_boundaries_and_nulls(frame):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("a", None),
        (None, "a"),
        ("a", ""),
        (None, None),
    ]
    keys = (
        frame("x string, y string", *pairs)
        .selectExpr(hashing.hash_key("x", "y"))
        .collect()
    )
    assert len({key for (key,) in keys} - {None}) == len(pairs)


def test_concat_digest_propagates_null_and_surrogate_key_uses_null_marker(frame):
    digest_exprs = hashing.concat_digest("x", "y"), hashing.surrogate_key(
        "x", "y", null_marker="?"
    )
    without_null, with_null = (
        frame("x int, y string", (1, "é"), (1, None))
        .selectExpr(*digest_exprs)
        .collect()
    )
    assert without_null[0] == hashlib.sha1("1é".encode()).hexdigest()
    assert tuple(with_null) == (None, hashlib.md5(b"1-?").hexdigest())
