"""Validation of incoming rows: type, not-null and length constraints, and schema enforcement."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from martwright.functions.parsing import Parser
from martwright.functions.sql import (
    Sql,
    any_of,
    evaluate_once,
    first_matching_label,
    literal,
    all_not_null,
    quoted,
    struct_of,
)
from martwright.operators.frames import select_columns
from martwright.operators.governance import get_column_tags, tag_columns
from martwright.session import kept


@dataclass(frozen=True)
class Field:
    """Parsing and validation rules for converting a raw string field to a typed column.

    Attributes:
        raw: The name of the raw string column.
        name: The name of the typed column.
        read: The parser for the raw value; None leaves it unchanged.
        required: Reject the row if the value is null or cannot be parsed.
        strict: Allow nulls, but reject the row if the value cannot be parsed.
        max_length: Reject the row if the raw value exceeds this many code points.
    """

    raw: str
    name: str
    read: Parser | None = None
    required: bool = False
    strict: bool = False
    max_length: int | None = None

    @property
    def value(self) -> Sql:
        """The aliased SQL expression for the typed column."""
        raw_col = quoted(self.raw)
        return f"{self.read(raw_col) if self.read else raw_col} AS {quoted(self.name)}"

    @property
    def faults(self) -> dict[str, Sql]:
        """The SQL predicates that reject a row, keyed by violation name."""
        raw_col, violations = quoted(self.raw), {}
        if self.required:
            violations["null"] = f"{raw_col} IS NULL"
        if self.read and (self.required or self.strict):
            violations["unreadable"] = (
                f"{raw_col} IS NOT NULL AND {self.read(raw_col)} IS NULL"
            )
        if self.max_length is not None:
            violations["too_long"] = (
                f"{raw_col} IS NOT NULL AND length({raw_col}) > {self.max_length}"
            )
        return violations


def conform_rows(
    raw_df: DataFrame,
    fields: Sequence[Field],
    keep: Sequence[str] = (),
    defaults: Mapping[str, Sql] | None = None,
) -> DataFrame:
    """Return the valid rows of ``raw_df``, parsed into typed columns.

    Args:
        keep: Additional columns to pass through.
        defaults: Default values for columns missing from the feed.
    """
    return select_columns(
        _parse_and_validate(raw_df, fields, *map(quoted, keep)).filter("_accepted"),
        [*(field.name for field in fields), *keep],
        *(f"{value} AS {quoted(name)}" for name, value in (defaults or {}).items()),
    )


@contextmanager
def screened(
    raw_df: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the valid and rejected rows, as returned by `conform_rows` and `get_rejected_rows`.

    If every parsed field is also validated, both results come from a single pass that is cached
    until the context exits. Otherwise, rescanning the validated fields is cheaper than caching
    all rows.
    """
    if any(field.read and not field.faults for field in fields):
        yield conform_rows(raw_df, fields, keep), get_rejected_rows(raw_df, fields)
        return
    output_cols = [*(field.name for field in fields), *keep]
    parsed_df = _parse_and_validate(
        raw_df, fields, *map(quoted, keep), f"{struct_of(raw_df.columns)} AS _raw"
    )
    with kept(
        select_columns(
            parsed_df, output_cols, "_accepted", "if(_accepted, NULL, _raw) AS _raw"
        )
    ) as cached_df:
        rejected_df = cached_df.filter("NOT _accepted").selectExpr("_raw.*")
        yield select_columns(
            cached_df.filter("_accepted"), output_cols
        ), get_rejected_rows(rejected_df, fields)


def _parse_and_validate(
    raw_df: DataFrame, fields: Sequence[Field], *extra_exprs: Sql
) -> DataFrame:
    # Validate required fields on their parsed values so that each is parsed only once.
    required_fields = [field for field in fields if field.required]
    other_violations = [
        predicate
        for field in fields
        for name, predicate in field.faults.items()
        if name == "too_long" or not field.required
    ]
    parsed_df = raw_df.selectExpr(
        evaluate_once(
            *(field.value for field in required_fields),
            f"{any_of(other_violations)} AS _faulty",
        ),
        *(field.value for field in fields if not field.required),
        *extra_exprs,
    )
    is_valid = (
        f"NOT _faulty AND {all_not_null(field.name for field in required_fields)}"
    )
    return parsed_df.selectExpr("*", f"{is_valid} AS _accepted")


def is_rejected(fields: Sequence[Field]) -> Sql:
    """Return a predicate that is true for the raw rows that `conform_rows` rejects."""
    return any_of(predicate for field in fields for predicate in field.faults.values())


def get_rejected_rows(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return the raw rows that `conform_rows` rejects, with an added ``violations`` array.

    Each entry contains the ``column_name``, the ``violation`` name and the ``bad_value``.
    """
    check_results = ", ".join(f"""struct(
            {literal(field.raw)} AS column_name,
            {first_matching_label(field.faults)} AS violation,
            {quoted(field.raw)} AS bad_value
        )""" for field in fields)
    violations = (
        f"filter(array({check_results}), verdict -> verdict.violation IS NOT NULL)"
    )
    return raw_df.filter(is_rejected(fields)).selectExpr(
        "*", f"{violations} AS violations"
    )


class SchemaDriftError(ValueError):
    """Raised when incoming column names or types do not match the table schema."""

    def __init__(self, drift: Mapping[str, str]):
        super().__init__(
            "; ".join(f"{name}: {change}" for name, change in drift.items())
        )
        self.drift = dict(drift)


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate ``df`` against ``schema`` and apply the schema's column order and tags.

    Raises:
        SchemaDriftError: If column names or types differ. Order and nullability are ignored.
    """
    expected_types = {column.name: column.dataType.simpleString() for column in schema}
    actual_types = dict(df.dtypes)
    drift = {
        name: f"{expected_types.get(name, 'absent')} in the table, {actual_types.get(name, 'absent')} offered"
        for name in expected_types | actual_types
        if expected_types.get(name) != actual_types.get(name)
    }
    if drift:
        raise SchemaDriftError(drift)
    missing_tags = get_column_tags(schema).items() - get_column_tags(df.schema).items()
    ordered_df = df if df.columns == schema.names else select_columns(df, schema.names)
    return tag_columns(ordered_df, dict(missing_tags))
