"""Upserts: deduplicate incoming rows by key and merge them into a table's current state.

Deduplication uses aggregates rather than window functions, so a key with millions of duplicates is
partially aggregated on the map side and shuffled only once per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from martwright.functions.sql import Sql, any_of, all_not_null, quoted, struct_of
from martwright.operators.frames import aggregate, columns_except, select_columns


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest."""
    latest_row = f"max_by({struct_of(columns_except(df, *keys))}, {struct_of(order_by)}) AS _latest"
    return select_columns(
        aggregate(df, map(quoted, keys), latest_row), keys, "_latest.*"
    )


def enforce_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the same rows with a runtime assertion that fails the job on duplicate keys."""
    first_row = f"first({struct_of(columns_except(df, *keys))}) AS _only"
    error_message = f"concat('repeated merge key: ', string({struct_of(keys)}))"
    counts_df = aggregate(df, map(quoted, keys), first_row, "count(*) AS _copies")
    return select_columns(
        counts_df.filter(f"assert_true(_copies = 1, {error_message}) IS NULL"),
        keys,
        "_only.*",
    )


def compute_upsert_changes(
    target_df: DataFrame | None,
    source_df: DataFrame,
    keys: Sequence[str],
    *,
    order_by: Sequence[str] = (),
    fixed: Sequence[str] = (),
    compare: Sequence[str] = (),
) -> DataFrame:
    """Return the rows inserted or updated by upserting ``source_df``, with their final values.

    Matched rows take all source values, including nulls. Columns that exist only in ``target_df``
    keep their values and are null in inserted rows. Keys must not be null.

    Args:
        target_df: The current state, one row per key; None before the first merge.
        order_by: Ordering used to deduplicate source rows. If omitted, duplicate keys fail the job.
        fixed: Columns that are set on insert and never updated.
        compare: If given, a matched row is updated only when one of these columns differs.
    """
    source_df = (
        get_latest_per_key(source_df, keys, order_by)
        if order_by
        else enforce_unique_keys(source_df, keys)
    )
    if target_df is None:
        return source_df

    target_only_cols = columns_except(target_df, *source_df.columns)
    stored_cols = dict.fromkeys([*target_only_cols, *fixed, *compare])
    stored_df = select_columns(target_df, keys, f"{struct_of(stored_cols)} AS _stored")
    # The aggregated source is already partitioned and sorted by key, which sort-merge join reuses.
    merged_df = source_df.join(stored_df.hint("merge"), list(keys), "left")
    if compare:
        has_changed = any_of(
            f"{name} IS DISTINCT FROM _stored.{name}" for name in map(quoted, compare)
        )
        merged_df = merged_df.filter(f"_stored IS NULL OR {has_changed}")

    def build_output_expr(name: str) -> Sql:
        column = quoted(name)
        if name in target_only_cols:
            return f"_stored.{column} AS {column}"
        if name in fixed:
            return f"if(_stored IS NULL, {column}, _stored.{column}) AS {column}"
        return column

    return merged_df.selectExpr(
        *map(build_output_expr, [*source_df.columns, *target_only_cols])
    )


def apply_upsert_changes(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply ``changes_df`` to ``target_df``, replacing matched rows and inserting new keys.

    When few keys change, Spark broadcasts them and ``target_df`` is not shuffled.
    """
    unchanged_df = target_df.join(
        select_columns(changes_df, keys), list(keys), "left_anti"
    )
    return select_columns(unchanged_df.unionByName(changes_df), target_df.columns)


def upsert(
    target_df: DataFrame | None,
    source_df: DataFrame,
    keys: Sequence[str],
    *,
    order_by: Sequence[str] = (),
    fixed: Sequence[str] = (),
    compare: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``source_df`` and return the full table. See `compute_upsert_changes` for options.

    As in SQL MERGE, null keys never match, so rows with a null key are always inserted.
    """
    keys_not_null = all_not_null(keys)
    changes_df = compute_upsert_changes(
        target_df,
        source_df.filter(keys_not_null),
        keys,
        order_by=order_by,
        fixed=fixed,
        compare=compare,
    ).unionByName(source_df.filter(f"NOT {keys_not_null}"), allowMissingColumns=True)
    return (
        changes_df
        if target_df is None
        else apply_upsert_changes(target_df, changes_df, keys)
    )


def upsert_all_loads(
    df: DataFrame,
    keys: Sequence[str],
    load_col: str,
    sequence_col: str,
    fixed: Sequence[str] = (),
) -> DataFrame:
    """Compute the result of upserting each load in order into an empty table, using one shuffle.

    Within a load, the row with the highest ``sequence_col`` (a unique integer) is used for each
    key. ``fixed`` columns come from the key's first load, and all other columns from its last.
    """
    first_values = f"min_by({struct_of(fixed)}, struct({quoted(load_col)}, ~{quoted(sequence_col)})) AS _first"
    # One aggregate per column lets Catalyst prune unused columns so they are never parsed.
    update_cols = [
        quoted(name)
        for name in columns_except(df, *keys, *fixed, load_col, sequence_col)
    ]
    last_values = [
        f"max_by({column}, {struct_of([load_col, sequence_col])}) AS {column}"
        for column in update_cols
    ]
    return select_columns(
        aggregate(df, map(quoted, keys), first_values, *last_values),
        keys,
        "_first.*",
        *update_cols,
    )


def delete_where(df: DataFrame, condition: Sql) -> DataFrame:
    """Remove rows matching ``condition``. As in SQL DELETE, rows where it is null are kept."""
    return df.filter(f"({condition}) IS NOT TRUE")
