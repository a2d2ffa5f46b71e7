"""Row versioning: type 2 slowly changing dimensions (SCD2) and snapshots.

A dimension versions rows by load time (``eff_start_ts``, ``eff_end_ts``, ``is_current_row``) and
detects changes by comparing attributes. A snapshot versions rows by the source's update timestamp
(``valid_from``, ``valid_to``) and detects changes from that timestamp alone. Both operators return
only the versions they close or open, so closed versions are never rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DateType, DecimalType, LongType, StringType

from martwright.functions.hashing import surrogate_key
from martwright.functions.sql import (
    Sql,
    column_list,
    literal,
    all_not_null,
    quoted,
    struct_of,
)
from martwright.operators.frames import (
    aggregate,
    columns_except,
    select_columns,
    union_with_label,
)
from martwright.operators.joins import lookup_join
from martwright.operators.merge import get_latest_per_key

# Per-type values that null attributes are treated as equal to during SCD2 change detection.
NULL_SENTINELS = {
    StringType: "",
    DecimalType: 0,
    LongType: -1,
    BooleanType: False,
    DateType: date(1900, 1, 1),
}


def _build_comparison_struct(df: DataFrame, attributes: Sequence[str]) -> Sql:
    """Build a struct of the attributes with nulls replaced by their sentinel values."""

    def fill_null(name: str) -> Sql:
        sentinel = NULL_SENTINELS.get(type(df.schema[name].dataType))
        return f"coalesce({quoted(name)}, {literal(sentinel)})"

    return f"struct({', '.join(map(fill_null, attributes))})"


def _timestamp_literal(timestamp: datetime | None) -> Sql:
    return f"cast({literal(timestamp)} AS timestamp_ntz)"


def _close_and_open_versions(
    changed_df: DataFrame,
    keys: Sequence[str],
    end_col: str,
    closed_at: Sql,
    open_end: datetime | None,
) -> DataFrame:
    """Emit a closed row for each key's ``_old`` version and an open row for its ``_new`` one."""
    closed_version = f"struct(_old AS _version, {closed_at} AS {end_col})"
    open_version = (
        f"struct(_new AS _version, {_timestamp_literal(open_end)} AS {end_col})"
    )
    versions_df = select_columns(
        changed_df, keys, f"inline(array({closed_version}, {open_version}))"
    )
    return select_columns(
        versions_df.filter("_version IS NOT NULL"), keys, "_version.*", end_col
    )


def compute_scd2_changes(
    current_df: DataFrame | None, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the SCD2 versions closed or opened by a single load.

    Args:
        current_df: The current version of each key; None before the first load.
        updates_df: The load's inserted or updated rows, one per key, with the keys, attributes and
            load time as ``eff_start_ts``. Rows that match their current version are ignored.
            Deleted keys are omitted and remain current.
    """
    if current_df is None:
        versions_df = updates_df.selectExpr(
            "*", f"{_timestamp_literal(None)} AS eff_end_ts"
        )
    else:
        attributes = columns_except(updates_df, *keys, "eff_start_ts")
        version = struct_of([*attributes, "eff_start_ts"])
        values = _build_comparison_struct(updates_df, attributes)
        old_df = select_columns(
            current_df, keys, f"{version} AS _old", f"{values} AS _old_values"
        )
        new_df = select_columns(
            updates_df, keys, f"{version} AS _new", f"{values} AS _new_values"
        )
        pairs_df = new_df.join(old_df.hint("merge"), list(keys), "left")
        changed_df = pairs_df.filter("_new_values IS DISTINCT FROM _old_values")
        versions_df = _close_and_open_versions(
            changed_df, keys, "eff_end_ts", "_new.eff_start_ts", open_end=None
        )
    return versions_df.selectExpr("*", "eff_end_ts IS NULL AS is_current_row")


def compute_current_versions(updates_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each key's current version in one pass, as if `compute_scd2_changes` ran per load.

    ``updates_df`` has one row per key and load, so the number of loads bounds each window
    partition. The result is an aggregate, so selecting only the keys skips the comparison.
    """
    attributes = columns_except(updates_df, *keys, "eff_start_ts")
    values = _build_comparison_struct(updates_df, attributes)
    previous_values = (
        f"lag({values}) OVER (PARTITION BY {column_list(keys)} ORDER BY eff_start_ts)"
    )
    version_start = f"if({values} IS DISTINCT FROM {previous_values}, eff_start_ts, NULL) AS _opens_at"
    current_version = (
        f"max_by({struct_of([*attributes, 'eff_start_ts'])}, _opens_at) AS _current"
    )
    per_key_df = aggregate(
        updates_df.selectExpr("*", version_start), map(quoted, keys), current_version
    )
    return select_columns(per_key_df, keys, "_current.*")


def find_scd2_violations(
    versions_df: DataFrame, key: str, hash_key: str
) -> dict[str, DataFrame]:
    """Return the failing rows for each of four integrity checks on a stored SCD2 dimension.

    The checks find keys without exactly one current version, gaps between consecutive versions,
    overlapping versions, and versions with a null or duplicate ``hash_key``.
    """
    key_col, hash_col = quoted(key), quoted(hash_key)
    current_counts_df = aggregate(
        versions_df, [key_col], "count_if(is_current_row) AS current_versions"
    )
    window_spec = f"PARTITION BY {key_col} ORDER BY eff_start_ts, eff_end_ts NULLS LAST"
    with_next_df = versions_df.selectExpr(
        "*", f"lead(eff_start_ts) OVER ({window_spec}) AS next_start_ts"
    )
    with_next_df = with_next_df.filter("next_start_ts IS NOT NULL")
    duplicate_hashes_df = aggregate(
        versions_df, [hash_col], "count(*) AS holders"
    ).filter("holders > 1")
    joined_df = lookup_join(versions_df, duplicate_hashes_df, [hash_key], "left")
    return {
        "bad_current_keys": current_counts_df.filter("current_versions <> 1"),
        "gap_count": with_next_df.filter("eff_end_ts < next_start_ts"),
        "overlap_count": with_next_df.filter(
            "eff_end_ts IS NULL OR eff_end_ts > next_start_ts"
        ),
        "bad_hash_keys": joined_df.filter(f"{hash_col} IS NULL OR holders IS NOT NULL"),
    }


def summarize_scd2_integrity(
    versions_df: DataFrame, key: str, hash_key: str
) -> DataFrame:
    """Return one row with the dimension's key and version counts, the failure count for each
    `find_scd2_violations` check, and a ``passed`` flag."""
    metric_dfs = {
        "key_count": select_columns(versions_df, [key]).distinct(),
        "version_count": versions_df,
        "current_count": versions_df.filter("is_current_row"),
        **(violations := find_scd2_violations(versions_df, key, hash_key)),
    }
    # Count before the union, or all checks would share a stage whose tasks each report on them all.
    count_dfs = {
        name: df.selectExpr("count(*) AS n") for name, df in metric_dfs.items()
    }
    counts_df = union_with_label("kind", count_dfs)
    summary_df = counts_df.selectExpr(
        *(f"sum(if(kind = {literal(name)}, n, 0)) AS {name}" for name in metric_dfs)
    )
    return summary_df.selectExpr("*", f"{' + '.join(violations)} = 0 AS passed")


def compute_snapshot_changes(
    snapshot_df: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    updated_at_col: str,
    clock: datetime,
    *,
    open_end: datetime | None = None,
    close_missing: bool = False,
) -> DataFrame:
    """Return the versions closed or opened by one snapshot of ``source``, each with an ``scd_id``.

    A key with no open version gets one starting at ``updated_at_col``. A strictly later timestamp
    closes the open version and opens a new one. Rows with a null key or timestamp are skipped, and
    the rest are deduplicated to the latest row per key.

    Args:
        snapshot_df: The latest version of each key, or all versions; None before the first run.
        clock: The run timestamp, stored as ``opened_at``.
        open_end: The ``valid_to`` value for open versions.
        close_missing: Whether to close keys missing from ``source``, effective at ``clock``.
    """
    valid_df = source.filter(all_not_null([*keys, updated_at_col]))
    candidates_df = get_latest_per_key(valid_df, keys, [updated_at_col]).selectExpr(
        "*", f"{literal(clock)} AS opened_at", f"{quoted(updated_at_col)} AS valid_from"
    )
    if snapshot_df is None:
        versions_df = candidates_df.selectExpr(
            "*", f"{_timestamp_literal(open_end)} AS valid_to"
        )
    else:
        version = struct_of(columns_except(candidates_df, *keys))
        old_df = select_columns(
            snapshot_df.filter(f"valid_to <=> {_timestamp_literal(open_end)}"),
            keys,
            f"{version} AS _old",
        )
        new_df = select_columns(candidates_df, keys, f"{version} AS _new")
        pairs_df = new_df.join(
            old_df.hint("merge"), list(keys), "full" if close_missing else "left"
        )
        changed_df = pairs_df.filter(
            "_old IS NULL OR _new IS NULL OR _new.valid_from > _old.valid_from"
        )
        closed_at = f"coalesce(_new.valid_from, {literal(clock)})"
        versions_df = _close_and_open_versions(
            changed_df, keys, "valid_to", closed_at, open_end
        )
    version_id = surrogate_key(*keys, "valid_from", "opened_at")
    return versions_df.selectExpr(
        "*", "valid_from AS updated_at", f"{version_id} AS scd_id"
    )


def join_as_of(
    df: DataFrame, snapshot_df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add the version valid at ``time_col`` (``in_force``) and the latest version (``newest``).

    Each is a struct, or null if no such version exists. A run opens at most one version per key,
    so a key's history is small enough to collect into an array. This makes the point-in-time
    lookup a single equi-join with no fan-out of ``df``.
    """
    version = struct_of(columns_except(snapshot_df, *keys))
    history_df = aggregate(
        snapshot_df,
        map(quoted, keys),
        f"collect_list({version}) AS _history",
        f"max_by({version}, opened_at) AS newest",
    )
    as_of = quoted(time_col)
    is_effective = (
        f"v -> v.valid_from <= {as_of} AND (v.valid_to IS NULL OR {as_of} < v.valid_to)"
    )
    effective_version = f"get(filter(_history, {is_effective}), 0) AS in_force"
    return select_columns(
        lookup_join(df, history_df, keys, "left"),
        df.columns,
        effective_version,
        "newest",
    )
