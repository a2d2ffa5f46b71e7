r"""Parse numbers, dates, timestamps and booleans from strings.

Spark's casts are too permissive for source data: ``2024`` is a date, ``7\t`` a number and ``yes``
a boolean. Each parser therefore validates the format before casting. Leading and trailing spaces
are ignored. Values that match no supported format, or overflow the target type, become null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from martwright.functions.sql import Sql, literal, literals

Parser = Callable[[Sql], Sql]

_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER = rf"{_MANTISSA}(?:[eE][+-]?0*\d{{1,4}})?"
# Values the decimal cast rejects: zero with any exponent, or a very large negative exponent.
_ZERO_OR_UNDERFLOW = (
    rf"[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?\d++|{_MANTISSA}[eE]-0*+\d{{5,}}"
)

_YEAR = r"(?!0000)\d{4}"
_DATE = rf"{_YEAR}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"
_OFFSET = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"

# Timestamp patterns for `read_time`. Group 1 captures the local date and time.
ANY_TIMESTAMP = rf"({_DATE}(?:[ T]{_TIME}(?:\.\d{{1,9}})?|(?= *\z)))(?:Z|{_OFFSET})?"
SQL_SECONDS = rf"({_DATE} {_TIME})"
SQL_NANOS = rf"({_DATE} {_TIME}(?:\.\d{{1,9}})?)"
ISO_SECONDS = rf"({_DATE}T{_TIME})"
ISO_MICROS = rf"({_DATE}T{_TIME}(?:\.\d{{1,6}})?)"

# Flag values treated as true.
TRUTHY = ("Y", "YES", "1", "TRUE")


def _anchored_pattern(form: str) -> Sql:
    return literal(rf"\A *+(?:{form}) *+\z")


def _matches_pattern(text: Sql, form: str) -> Sql:
    return f"rlike({text}, {_anchored_pattern(form)})"


def null_if_token(text: Sql, null_tokens: Sequence[str]) -> Sql:
    """Replace ``text`` with null if it exactly matches one of the source's missing-value tokens."""
    return f"if({text} IN ({literals(null_tokens)}), NULL, {text})"


def read_trimmed(text: Sql) -> Sql:
    """Trim leading and trailing spaces."""
    return f"trim({text})"


def read_decimal(text: Sql, precision: int, scale: int) -> Sql:
    """Parse a decimal with optional sign, point and exponent, rounding half away from zero."""
    normalized = f"""CASE
        WHEN {_matches_pattern(text, _MANTISSA)} THEN {text}
        WHEN {_matches_pattern(text, _ZERO_OR_UNDERFLOW)} THEN '0'
        WHEN {_matches_pattern(text, _NUMBER)} THEN {text}
    END"""
    return f"try_cast({normalized} AS decimal({precision}, {scale}))"


def read_whole(text: Sql) -> Sql:
    """Parse and round to ``bigint``, so ``007``, `` 7 `` and ``7.0`` yield the same id."""
    # The integer cast is much cheaper than a regex, and is lenient only at the ends of the string.
    has_digit_ends = (
        f"{_starts_with_digit(text)} AND {_starts_with_digit(f'substr({text}, -1)')}"
    )
    return f"""coalesce(
        if({has_digit_ends} AND NOT contains({text}, '.'), try_cast({text} AS bigint), NULL),
        try_cast({read_decimal(text, 38, 0)} AS bigint)
    )"""


def _starts_with_digit(text: Sql) -> Sql:
    return f"{text} >= '0' AND {text} < ':'"


def read_iso_date(text: Sql) -> Sql:
    """Parse a date in ``yyyy-MM-dd`` format."""
    return f"try_cast(if({_matches_pattern(text, _DATE)}, {text}, NULL) AS date)"


def read_date(text: Sql) -> Sql:
    """Parse a date in ``yyyy-MM-dd``, ``M/d/yyyy`` or ``d-MMM-yyyy`` format."""
    slash_pattern = rf"\d\d?/\d\d?/{_YEAR}"
    month_name_pattern = rf"\d\d?-[A-Za-z]{{3}}-{_YEAR}"
    return f"""CASE
        WHEN {_matches_pattern(text, _DATE)} THEN try_cast({text} AS date)
        WHEN {_matches_pattern(text, slash_pattern)} THEN try_to_date(trim({text}), 'M/d/yyyy')
        WHEN {_matches_pattern(text, month_name_pattern)} THEN try_to_date(trim({text}), 'd-MMM-yyyy')
    END"""


def read_time(text: Sql, form: str = ANY_TIMESTAMP) -> Sql:
    """Parse a ``timestamp_ntz`` matching ``form``, truncated to microseconds, ignoring offsets."""
    return f"try_cast(regexp_extract({text}, {_anchored_pattern(form)}, 1) AS timestamp_ntz)"


def read_utc_time(text: Sql) -> Sql:
    """Parse any supported timestamp format and convert to UTC, assuming UTC without an offset."""
    suffix = f"substring(rtrim({text}), -6)"
    hours = f"substr({suffix}, 1, 3)"
    minutes = f"overlay({suffix} PLACING '' FROM 2 FOR 3)"
    parsed_offset = f"try_cast({hours} AS int) * 60 + try_cast({minutes} AS int)"
    offset_minutes = f"if(rlike({suffix}, {literal(_OFFSET)}), {parsed_offset}, 0)"
    return _null_if_out_of_range(
        f"timestampadd(MINUTE, -{offset_minutes}, {read_time(text)})"
    )


def _null_if_out_of_range(timestamp: Sql) -> Sql:
    """Return null outside years 1-9999. Clamping, unlike a range check, evaluates the input once."""
    lower = "TIMESTAMP_NTZ'0000-12-31 23:59:59.999999'"
    upper = "TIMESTAMP_NTZ'+10000-01-01'"
    return f"nullif(nullif(least(greatest({timestamp}, {lower}), {upper}), {upper}), {lower})"


def read_boolean(text: Sql) -> Sql:
    """Parse ``true`` or ``false`` case-insensitively; anything else becomes null."""
    return f"try_cast(if({_matches_pattern(text, '(?i)true|false')}, {text}, NULL) AS boolean)"


def is_truthy(text: Sql) -> Sql:
    """Check whether a flag is in `TRUTHY`, ignoring case; false for null."""
    return f"coalesce({_matches_pattern(text, '(?iu)' + '|'.join(TRUTHY))}, false)"


def parse_or_fail(text: Sql, parser: Parser) -> Sql:
    """Apply ``parser`` to ``text``, failing the job if a non-null value cannot be parsed."""
    error_expr = f"raise_error(concat('unreadable value: ', {text}))"
    return f"if({text} IS NULL, NULL, coalesce({parser(text)}, {error_expr}))"
