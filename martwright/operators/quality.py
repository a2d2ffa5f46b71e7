"""Data quality checks and table profiling. A check passes if it has no failing rows."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from martwright.functions.sql import Sql, literal, all_not_null, quoted
from martwright.operators.frames import aggregate, union_all
from martwright.operators.joins import lookup_join

logger = logging.getLogger(__name__)

WARN, ERROR = "warn", "error"


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count the rows for each distinct value of a column, including null, as ``n_records``."""
    return aggregate(df, [quoted(column)], "count(*) AS n_records")


def find_duplicates(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values as ``unique_field``, with their counts as ``n_records``."""
    counts_df = value_counts(df.filter(all_not_null([column])), column)
    return counts_df.filter("n_records > 1").withColumnRenamed(column, "unique_field")


def find_orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return child rows whose non-null ``foreign_key`` has no matching ``parent_key``."""
    parent_keys_df = parent_df.selectExpr(
        f"{quoted(parent_key)} AS {quoted(foreign_key)}"
    ).distinct()
    return lookup_join(
        child_df.filter(all_not_null([foreign_key])),
        parent_keys_df,
        [foreign_key],
        "left_anti",
    )


@dataclass(frozen=True, eq=False)
class Check:
    """A data quality check. Its failures are the ``rows`` that match the ``fails`` predicate."""

    model: str
    column_name: str
    test_name: str
    rows: DataFrame
    fails: Sql
    severity: str = ERROR

    def failing_rows(self) -> DataFrame:
        """Return the rows that fail this check."""
        return self.rows.filter(self.fails)


@dataclass(frozen=True, eq=False)
class ModelChecks:
    """Factory for the standard data quality checks on one table."""

    model: str
    rows: DataFrame
    severity: str = ERROR

    def not_null(self, column: str) -> Check:
        """Check that the column contains no nulls."""
        return self.never(f"{quoted(column)} IS NULL", column, "not_null")

    def no_nulls(self) -> Check:
        """Check that no column contains nulls."""
        return self.never(f"NOT {all_not_null(self.rows.columns)}", "*", "no_nulls")

    def at_least(self, column: str, minimum: float) -> Check:
        """Check that no value is below ``minimum``. Nulls pass."""
        return self.never(f"{quoted(column)} < {literal(minimum)}", column, "at_least")

    def unique(self, column: str) -> Check:
        """Check that non-null values are unique. Each duplicated value counts as one failure."""
        return self._none_of(find_duplicates(self.rows, column), column, "unique")

    def relationship(self, column: str, parent_df: DataFrame, parent_key: str) -> Check:
        """Check referential integrity: every non-null value must match a ``parent_key``."""
        return self._none_of(
            find_orphans(self.rows, column, parent_df, parent_key),
            column,
            "relationships",
        )

    def never(self, condition: Sql, column: str, test_name: str) -> Check:
        """Check that no row matches ``condition``."""
        return Check(self.model, column, test_name, self.rows, condition, self.severity)

    def _none_of(self, failures_df: DataFrame, column: str, test_name: str) -> Check:
        return Check(self.model, column, test_name, failures_df, "true", self.severity)


def build_quality_report(checks: Sequence[Check]) -> DataFrame:
    """Return the ``failures`` count per check. Checks on the same DataFrame share one scan."""
    checks_by_df_id: dict[int, list[Check]] = {}
    for check in checks:
        checks_by_df_id.setdefault(id(check.rows), []).append(check)

    return union_all(
        _count_failures(group) for group in checks_by_df_id.values()
    ).selectExpr(
        "* EXCEPT (severity)",
        "failures > 0 AS should_warn",
        f"failures > 0 AND severity = {literal(ERROR)} AS should_error",
    )


def _count_failures(checks: Sequence[Check]) -> DataFrame:
    result_structs = ", ".join(f"""struct(
            {literal(check.model)} AS model,
            {literal(check.column_name)} AS column_name,
            {literal(check.test_name)} AS test_name,
            {literal(check.severity)} AS severity,
            count_if({check.fails}) AS failures
        )""" for check in checks)
    return checks[0].rows.selectExpr(f"inline(array({result_structs}))")


class DataQualityError(RuntimeError):
    """Raised when checks with severity ``error`` fail."""


def enforce_quality(report_df: DataFrame) -> None:
    """Log a warning per failed check from `build_quality_report`, then raise if any is an error."""
    errors = []
    for row in report_df.filter("should_warn").collect():
        message = (
            f"{row.test_name} on {row.model}.{row.column_name}: {row.failures} failures"
        )
        logger.warning(message)
        if row.should_error:
            errors.append(message)
    if errors:
        raise DataQualityError("; ".join(errors))


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the position, data type, row count and null count for each column of each table."""
    return union_all(_profile_table(name, df) for name, df in tables.items())


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    column_structs = ", ".join(f"""struct(
            {literal(table_name)} AS table_name,
            {literal(name)} AS column_name,
            {position} AS column_index,
            {literal(data_type)} AS data_type,
            count(*) AS row_count,
            count(*) - count({quoted(name)}) AS null_count
        )""" for position, (name, data_type) in enumerate(df.dtypes, start=1))
    return df.selectExpr(f"inline(array({column_structs}))")
