import re
from datetime import datetime
from pathlib import Path

import pytest

from martwright.operators import joins
from martwright.operators.changes import compute_change_feed
from martwright.operators.constraints import SchemaDriftError
from martwright.operators.merge import compute_upsert_changes
from martwright.sources import tables
from martwright.sources.folders import Folder
from martwright.sources.tables import (
    ChangeTable,
    KeyedTable,
    Table,
    batch_at,
    batch_id_to_load_time,
)
from tests.support import to_multiset, get_final_plan

ROW_SCHEMA = "k int, v string"


def test_batch_ids_preserve_load_time_order_and_precision():
    load_times = [
        datetime.min,
        datetime(1969, 12, 31),
        datetime(2025, 1, 1, 0, 0, 0, 1),
        datetime.max,
    ]
    assert [
        batch_id_to_load_time(batch_id)
        for batch_id in sorted(map(batch_at, load_times))
    ] == load_times


def test_append_is_idempotent_per_batch(frame, folder):
    special_chars_dir = folder / "a [b] {c}*"
    for batch_id in (1, 2, 2, 1):
        Table(special_chars_dir).append(batch_id, frame(ROW_SCHEMA, (batch_id, "x")))
    assert to_multiset(Table(special_chars_dir).read()) == to_multiset(
        [(1, "x"), (2, "x")]
    )


def test_failed_write_is_not_committed_and_can_be_retried(spark, folder):
    Table(folder).append(1, spark.range(1))
    with pytest.raises(Exception, match="boom"):
        Table(folder).append(
            2, spark.range(99).filter("assert_true(id < 98, 'boom') IS NULL")
        )
    assert Table(folder).batches() == [1]
    Table(folder).append(2, spark.range(2))
    assert Table(folder).read().count() == 3


def test_missing_table_is_reported(folder):
    assert Table(folder).read_if_exists() is None
    with pytest.raises(FileNotFoundError):
        Table(folder).read()


def test_table_can_be_replaced_by_query_on_itself(frame, folder):
    table = Table(folder)
    table.append(1, frame(ROW_SCHEMA, (1, "a"), (2, "b")))
    original_df = table.read()
    table.replace(2, original_df.filter("k = 2"))
    table.append(3, frame(ROW_SCHEMA, (3, "c")))
    assert to_multiset(Table(folder).read(), "k") == to_multiset([(2,), (3,)])
    assert original_df.count() == 2


@pytest.mark.parametrize(
    "schema, drifted",
    [
        ("k int, v string, w int", {"w"}),
        ("k int", {"v"}),
        ("k bigint, v string", {"k"}),
        ("key int, v string", {"k", "key"}),
    ],
)
def test_schema_drift_fails_write_and_reports_drifted_columns(
    frame, folder, schema, drifted
):
    table = Table(folder)
    table.append(1, frame(ROW_SCHEMA, (1, "a")))
    files_before = set(Path(folder.path).rglob("*"))
    for write in (table.append, table.refill):
        with pytest.raises(SchemaDriftError) as exc_info:
            write(2, frame(schema))
        assert set(exc_info.value.drift) == drifted
    assert set(Path(folder.path).rglob("*")) == files_before


def test_reordered_columns_are_matched_by_name(frame, folder):
    table = Table(folder)
    table.append(1, frame(ROW_SCHEMA))
    table.refill(2, frame("v string, k int", ("a", 1)))
    assert to_multiset(table.read()) == to_multiset([(1, "a")])


def test_compaction_preserves_data_and_increments(frame, folder, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER_BATCHES", 2)
    table = KeyedTable(folder, ["k"])
    expected_state = {}
    for batch_id in range(5):
        changes = {0: str(batch_id), batch_id: str(batch_id)}
        table.merge(batch_id, frame(ROW_SCHEMA, *changes.items()))
        expected_state |= changes
        assert (
            to_multiset(table.read())
            == to_multiset(table.current())
            == to_multiset(expected_state.items())
        )
    assert table.images.batches == [1, 3]
    assert to_multiset(table.increment(1)) == to_multiset([(0, "1"), (1, "1")])


def test_partition_filter_is_pushed_down_to_every_scan(frame, folder):
    table = KeyedTable(folder, ["k"], partition_by=["year"])
    for batch_id in range(3):
        table.merge(
            batch_id,
            frame(f"{ROW_SCHEMA}, year int", (1, str(batch_id), 2024), (2, "x", 2025)),
        )
    filtered_df = table.read().filter("year = 2024")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    pruned_scans = re.findall(r"PartitionFilters: \[[^]]*year#\d+ = 2024", plan)
    assert len(pruned_scans) == plan.count("FileScan") > 0
    assert to_multiset(filtered_df) == to_multiset([(1, "2", 2024)])


def test_large_table_is_filtered_by_key_only_for_small_key_sets(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(tables, "LARGE_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    table = KeyedTable(folder, ["id"])
    table.merge(1, spark.range(10))
    assert to_multiset(table.current(wanted=spark.range(3))) == to_multiset(
        spark.range(3)
    )
    assert table.current(wanted=spark.range(4)).count() == 10


@pytest.mark.parametrize(
    "column, ids", [("id", [0, 1, 2]), ("parent", [0, 1, 2, 3, 4, 5])]
)
def test_selective_read_filters_without_broadcast(
    spark, folder, monkeypatch, column, ids
):
    monkeypatch.setattr(tables, "LARGE_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    table = KeyedTable(folder, ["id"])
    for batch_id, num_rows in enumerate([20, 2]):
        table.merge(
            batch_id,
            spark.range(num_rows).selectExpr(
                "id", "id div 2 AS parent", f"{batch_id} AS v"
            ),
        )
    filtered_df = table.current(
        spark.range(9).selectExpr(f"id % 3 AS {column}"), selective=True
    )
    assert "Broadcast" not in get_final_plan(filtered_df)
    assert to_multiset(filtered_df, "id", "v") == to_multiset(
        (key, int(key < 2)) for key in ids
    )


def test_large_table_is_bucketed_only_with_enough_data(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "LARGE_TABLE_BYTES", 1_000)
    table = KeyedTable(folder, ["id"])
    table.merge(1, spark.range(500).coalesce(1))
    assert table.is_large() and len(table.read().inputFiles()) == 1
    table.merge(2, spark.range(5_000))
    assert "Bucketed: true" in get_final_plan(table.read().groupBy("id").count())
    assert to_multiset(table.current()) == to_multiset(spark.range(5_000))


def test_reading_latest_records_sorts_at_most_once(frame, folder, monkeypatch):
    monkeypatch.setattr(tables, "ONE_TASK_BYTES", 0)
    table = KeyedTable(folder, ["k"])
    table.merge(1, frame(ROW_SCHEMA, (1, "a"), (2, "a")))
    assert "Sort [" not in get_final_plan(table.current())
    table.merge(2, frame(ROW_SCHEMA, (2, None), (3, "b")))
    assert get_final_plan(table.current()).count("Sort [") == 1
    assert to_multiset(table.current()) == to_multiset([(1, "a"), (2, None), (3, "b")])


def test_large_table_works_unbucketed_when_catalog_does_not_support_path(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(tables, "LARGE_TABLE_BYTES", 0)
    table = KeyedTable(folder / "a [b] c", ["id"])
    for batch_id in range(2):
        table.merge(batch_id, spark.range(batch_id + 2))
    assert to_multiset(table.current()) == to_multiset(spark.range(3))


def test_small_table_is_read_without_shuffle(frame, folder):
    table = KeyedTable(folder, ["id"])
    for batch_id, rows in enumerate(
        [[(1, "a"), (2, "b")], [(2, "c")], [(2, "d"), (3, "e")]]
    ):
        table.merge(batch_id, frame("id int, name string", *rows))
    assert to_multiset(table.read()) == to_multiset([(1, "a"), (2, "d"), (3, "e")])
    assert "hashpartitioning" not in get_final_plan(table.read())


def test_read_does_not_broadcast_keys_of_large_increments(spark, folder):
    table = KeyedTable(folder, ["id"])
    table.merge(1, spark.range(10).selectExpr("id", "'old' AS v"))
    table.merge(
        2, spark.range(5, 40_000).selectExpr("id", "sha2(string(id), 256) AS v")
    )
    table.merge(3, spark.range(4, 8).selectExpr("id", "'new' AS v"))
    counts_df = (
        table.read()
        .selectExpr("if(length(v) = 3, v, 'hash') AS v")
        .groupBy("v")
        .count()
    )
    assert "Broadcast" not in get_final_plan(counts_df)
    assert to_multiset(counts_df) == to_multiset(
        [("old", 4), ("new", 4), ("hash", 39_992)]
    )


def test_merge_into_large_table_shuffles_only_source_rows(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "LARGE_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    table_dir = Folder(session, folder.path) / "a b%20c"

    def compute_changes(batch_id: int):
        source_df = session.range(batch_id * 10, batch_id * 10 + 20).selectExpr(
            "id", f"{batch_id} AS first"
        )
        target_df = KeyedTable(table_dir, ["id"]).current(wanted=source_df.select("id"))
        return compute_upsert_changes(
            target_df,
            source_df.union(source_df),
            ["id"],
            order_by=["first"],
            fixed=["first"],
        )

    for batch_id in range(3):
        KeyedTable(table_dir, ["id"]).merge(batch_id, compute_changes(batch_id))
    plan = get_final_plan(compute_changes(3))
    assert plan.count("Bucketed: true") == plan.count("FileScan") == 1
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index("Range")
    merged_df = KeyedTable(table_dir, ["id"]).read()
    assert to_multiset(merged_df) == to_multiset(
        (key, max(key // 10 - 1, 0)) for key in range(40)
    )
    assert not session.catalog.listTables()


def test_change_table_restores_every_state_across_compactions(
    frame, folder, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AFTER_BATCHES", 2)
    states = [{1: "a", 2: "a"}, {1: "b"}, {1: "b", 2: None}, {}, {3: "c"}]
    table = ChangeTable(folder, ["k"])
    for batch_id, state in enumerate(states):
        table.merge(
            batch_id,
            compute_change_feed(
                table.read_if_exists(), frame(ROW_SCHEMA, *state.items()), ["k"]
            ),
        )
    for batch_id, state in enumerate([{}, *states]):
        assert to_multiset(table.before(batch_id)) == to_multiset(state.items())
