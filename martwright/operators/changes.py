"""Change data capture (CDC): compute and apply row changes, and restore earlier table states.

A change record is a table row plus ``change_action`` and ``is_update``. An update is either a
``DELETE`` of the old row and an ``INSERT`` of the new row, both with ``is_update`` set, or a single
``UPDATE``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from martwright.functions.sql import literal, quoted, struct_of
from martwright.operators.frames import aggregate, columns_except, select_columns
from martwright.operators.joins import broadcast_if_small, lookup_join
from martwright.operators.merge import get_latest_per_key

CHANGE_COLUMNS = ("change_action", "is_update")

_RUN_COPIES = 100_000


def mark_as_changes(df: DataFrame, action: str) -> DataFrame:
    """Mark every row as a plain ``INSERT`` or ``DELETE``."""
    return df.selectExpr(
        "*", f"{literal(action)} AS change_action", "false AS is_update"
    )


def compute_change_feed(
    before_df: DataFrame | None, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the changes from ``before_df`` to ``after_df``. Keys must be unique and non-null.

    Values are compared with null-safe equality. Without keys, the tables are compared as
    multisets, which produces only plain inserts and deletes.
    """
    if before_df is None:
        return mark_as_changes(after_df, "INSERT")
    if not keys:
        return _compute_multiset_changes(before_df, after_df)

    values = struct_of(columns_except(after_df, *keys))
    old_df = select_columns(before_df, keys, f"{values} AS _old")
    new_df = select_columns(after_df, keys, f"{values} AS _new")
    return _pairs_to_changes(old_df.join(new_df, list(keys), "full"), keys)


def _compute_multiset_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Emit one change per row occurrence added or removed, splitting large counts across tasks."""
    signed_df = after_df.selectExpr("*", "1 AS _sign").unionByName(
        before_df.selectExpr("*", "-1 AS _sign")
    )
    net_counts_df = aggregate(
        signed_df, map(quoted, after_df.columns), "sum(_sign) AS _gain"
    )
    chunk_starts = f"explode(sequence(1, abs(_gain), {_RUN_COPIES})) AS _first"
    num_partitions = after_df.sparkSession.sparkContext.defaultParallelism
    chunks_df = (
        net_counts_df.filter("_gain <> 0")
        .selectExpr("*", chunk_starts)
        .repartition(num_partitions)
    )
    copies = f"explode(sequence(_first, least(abs(_gain), _first + {_RUN_COPIES - 1}))) AS _copy"
    action = "if(_gain > 0, 'INSERT', 'DELETE') AS change_action"
    return select_columns(
        chunks_df, after_df.columns, action, "false AS is_update", copies
    ).drop("_copy")


def compute_net_changes(
    target_df: DataFrame | None,
    changes_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Compute the net effect of applying ``changes_df`` in order, as at most one change per key.

    An insert is ignored if the key exists, an update is ignored if it does not, and a plain delete
    removes the key. Any other record, such as the ``DELETE`` half of an update, is a no-op. Keys
    must not be null.

    A key's changes are never replayed sequentially or collected in one place. The result depends on
    only three of them: the last delete, the first insert after it, and the last update.
    """
    values = struct_of(columns_except(changes_df, *keys, *order_by, *CHANGE_COLUMNS))
    change_type = """CASE
        WHEN change_action = 'UPDATE' OR (change_action = 'INSERT' AND is_update) THEN 'UPDATE'
        WHEN NOT is_update THEN change_action
    END"""
    events_df = select_columns(
        changes_df,
        keys,
        f"{change_type} AS _kind",
        f"{struct_of(order_by)} AS _at",
        f"{values} AS _row",
    )
    quoted_keys = [quoted(name) for name in keys]
    last_deletes_df = aggregate(
        events_df.filter("_kind = 'DELETE'"), quoted_keys, "max(_at) AS _deleted_at"
    )
    is_undeleted_insert = (
        "_kind = 'INSERT' AND (_deleted_at IS NULL OR _at > _deleted_at)"
    )
    per_key_df = aggregate(
        lookup_join(events_df, broadcast_if_small(last_deletes_df), keys, "left"),
        quoted_keys,
        "bool_or(_deleted_at IS NOT NULL) AS _was_deleted",
        f"min(struct(_at, _row)) FILTER (WHERE {is_undeleted_insert}) AS _insert",
        "max(struct(_at, _row)) FILTER (WHERE _kind = 'UPDATE') AS _update",
    )

    old_df = select_columns(
        changes_df.limit(0) if target_df is None else target_df,
        keys,
        f"{values} AS _old",
    )
    new_values = """CASE
        WHEN _old IS NOT NULL AND NOT _was_deleted THEN coalesce(_update._row, _old)
        WHEN _update._at > _insert._at THEN _update._row
        ELSE _insert._row
    END"""
    joined_df = per_key_df.join(old_df.hint("merge"), list(keys), "left")
    return _pairs_to_changes(
        select_columns(joined_df, keys, "_old", f"{new_values} AS _new"), keys
    )


def _pairs_to_changes(pairs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert each key's nullable ``_old`` and ``_new`` row images into change records."""
    images_df = select_columns(
        pairs_df.filter("_old IS DISTINCT FROM _new"),
        keys,
        "explode(map('DELETE', _old, 'INSERT', _new)) AS (change_action, _row)",
        "_old IS NOT NULL AND _new IS NOT NULL AS is_update",
    )
    return select_columns(
        images_df.filter("_row IS NOT NULL"), keys, "_row.*", *CHANGE_COLUMNS
    )


def apply_changes(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``changes_df`` using the rules of `compute_net_changes` and return the full table.

    ``order_by`` can be omitted if each key changes at most once, as with `compute_change_feed`.
    """
    net_changes_df = compute_net_changes(target_df, changes_df, keys, order_by)
    unchanged_df = target_df.join(
        select_columns(net_changes_df, keys), list(keys), "left_anti"
    )
    upserts_df = net_changes_df.filter("change_action = 'INSERT'").drop(*CHANGE_COLUMNS)
    return select_columns(unchanged_df.unionByName(upserts_df), target_df.columns)


def restore_before(log_df: DataFrame, keys: Sequence[str], batch_id: int) -> DataFrame:
    """Rebuild a table's state before a batch from a log of net changes tagged with ``batch_id``."""
    # INSERT sorts after DELETE, so an update's post-image takes precedence within its batch.
    latest_df = get_latest_per_key(
        log_df.filter(f"batch_id < {batch_id}"), keys, ["batch_id", "change_action"]
    )
    return latest_df.filter("change_action = 'INSERT'").drop(
        "batch_id", *CHANGE_COLUMNS
    )
