"""Helpers for building DataFrames from SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from martwright.functions.sql import Sql, literal, quoted


def select_columns(
    df: DataFrame, columns: Iterable[str], *extra_exprs: Sql
) -> DataFrame:
    """Select ``columns`` by name, followed by ``extra_exprs``."""
    return df.selectExpr(*map(quoted, columns), *extra_exprs)


def columns_except(df: DataFrame, *excluded_cols: str) -> list[str]:
    """Return the column names not in ``excluded_cols``, preserving their order."""
    return [name for name in df.columns if name not in excluded_cols]


def aggregate(df: DataFrame, group_by: Iterable[Sql], *agg_exprs: Sql) -> DataFrame:
    """Return the equivalent of ``SELECT group_by, agg_exprs FROM df GROUP BY group_by``."""
    return df.groupBy(*map(expr, group_by)).agg(*map(expr, agg_exprs))


def with_scalar_subquery(
    df: DataFrame, name: str, other_df: DataFrame, agg_expr: Sql
) -> DataFrame:
    """Add an aggregate of ``other_df`` as a column, using a scalar subquery instead of a join."""
    return df.withColumn(name, other_df.selectExpr(agg_expr).scalar())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the named DataFrames, recording each one's name in a leading ``label_col`` column."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {quoted(label_col)}", "*")
        for name, df in dfs.items()
    )
