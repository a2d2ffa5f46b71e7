"""Tests for the streaming jobs. The sales and bookings in the input files are synthetic."""

import os
from datetime import date, timedelta

import pytest

from martwright.plans.expected import get_expected_sql, build_standalone_sql
from martwright.plans.food import feeds
from martwright.plans.food.hubs import FeedTables
from martwright.plans.hotel.warehouse import stream_daily_bookings
from martwright.plans.sales.warehouse import (
    LAYOUT,
    SALE_SCHEMA,
    CleanSales,
    RawSales,
    SalesWarehouse,
)
from martwright.sources import tables
from martwright.sources.archive import Archive, get_load_times
from martwright.sources.replay import replay_into
from martwright.sources.tables import Table
from martwright.streaming.readers import stream_table
from tests.support import (
    assert_matches_sql,
    to_multiset,
    data_folder,
    stop_before_writing,
    write_file,
)


def test_files_stream_from_raw_to_clean_and_earlier_state_can_be_restored(
    spark, frame, folder
):
    landing_dir = folder / "drop"
    warehouse_dir = folder / "sales"
    write_file(
        landing_dir, "1.csv", "day,amount\n2025-12-05,10.5\n12/6/2025,NULL\ntotal,99\n"
    )
    SalesWarehouse(warehouse_dir).run(landing_dir, every=None)

    raw = RawSales(warehouse_dir / "raw")
    raw.insert(frame(LAYOUT.schema, ("7-Dec-2025", "7"), (None, None)))
    raw.delete("date_text = '2025-12-05'")
    write_file(landing_dir, "2.csv", "day,amount\n2025-12-06,1\n")
    SalesWarehouse(warehouse_dir).run(landing_dir, every=None)
    SalesWarehouse(warehouse_dir).run(landing_dir, every=None)

    raw = RawSales(warehouse_dir / "raw")
    clean = CleanSales(warehouse_dir / "clean")
    assert raw.read().count() == 5
    assert to_multiset(raw.log.read(), "change_action") == {
        ("INSERT",): 6,
        ("DELETE",): 1,
    }
    assert to_multiset(clean.rejected.read(), "date_text") == to_multiset(
        [("total",), (None,)]
    )

    restored_table = Table(folder / "copy")
    clean.restore(2, restored_table)
    assert to_multiset(restored_table.read()) == to_multiset(
        [(date(2025, 12, 5), 11), (date(2025, 12, 6), None)]
    )
    assert to_multiset(clean.table.read()) == to_multiset(
        [(date(2025, 12, 6), None), (date(2025, 12, 7), 7)]
    )


def test_raw_table_streams_all_changes_after_compaction(frame, folder, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER_BATCHES", 2)
    warehouse = SalesWarehouse(folder)
    for day in (1, 2):
        warehouse.raw.insert(frame(LAYOUT.schema, (f"2025-01-0{day}", "5")))
    warehouse.raw.delete("date_text = '2025-01-01'")
    warehouse.clean.follow(warehouse.raw.log, every=None)

    assert len(warehouse.raw.log.images.batches) == 1
    assert to_multiset(SalesWarehouse(folder).raw.read()) == to_multiset(
        [("2025-01-02", "5")]
    )
    assert to_multiset(warehouse.clean.read()) == to_multiset([(date(2025, 1, 2), 5)])


def test_streams_with_trigger_interval_ingest_new_files(spark, folder):
    landing_dir = folder / "drop"
    warehouse_dir = folder / "sales"
    queries = SalesWarehouse(warehouse_dir).run(landing_dir, every="100 milliseconds")
    try:
        for day in (1, 2):
            temp_file = write_file(
                landing_dir, "_upload", f"day,amount\n2025-12-0{day},{day}\n"
            )
            temp_file.rename(temp_file.with_name(f"{day}.csv"))
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert to_multiset(
        CleanSales(warehouse_dir / "clean").table.read(), "sale_amount"
    ) == to_multiset([(1,), (2,)])


def test_sales_merge_handles_all_loads_in_one_micro_batch(spark, folder, odd_sources):
    change_log = Table(folder / "raw")
    clean = CleanSales(folder / "clean")
    changes_df = Archive(spark, odd_sources).table("daily_sales_changes")
    list(replay_into(change_log, changes_df))
    clean.follow(change_log, every=None)
    assert clean.rejected.batches() == [0]
    assert [statement.loaded_at for statement in clean.statements()] == get_load_times(
        changes_df
    )
    assert_matches_sql(
        clean.table.read(), get_expected_sql("sales_stream_merge"), odd_sources
    )


@pytest.mark.parametrize("drained", ["singly", "together", "one file per batch"])
def test_deduplication_keeps_first_sale_regardless_of_file_batching(folder, drained):
    landing_dir = folder / "drop"
    warehouse = SalesWarehouse(folder / "sales")
    lines_by_file = {
        "z-oldest.csv": ["2025-01-01,1"],
        "a-larger.csv": [
            "2025-01-01,2",
            *(f"2025-01-02,{amount}" for amount in range(3, 500)),
        ],
        "m-newest.csv": ["2025-01-02,0"] * 2000,
    }
    for mtime, (filename, lines) in enumerate(lines_by_file.items(), start=1):
        os.utime(
            write_file(landing_dir, filename, "\n".join(["day,amount", *lines])),
            (mtime, mtime),
        )
        if drained == "singly":
            warehouse.run(landing_dir, every=None)
    warehouse.raw.ingest(landing_dir, max_files=None if drained == "together" else 1)
    warehouse.clean.follow(warehouse.raw.log, every=None)
    assert to_multiset(warehouse.clean.read()) == to_multiset(
        [(date(2025, 1, 1), 1), (date(2025, 1, 2), 3)]
    )


def test_unclosed_quote_fails_ingestion_without_writing_rows(folder):
    write_file(folder, "drop/cut.csv", 'day,amount\n2025-01-01,"1\n2025-01-02,2\n')
    raw = RawSales(folder / "raw")
    with pytest.raises(Exception, match="malformed record in .*cut.csv"):
        raw.ingest(folder / "drop")
    assert not raw.log.exists()


def test_clean_table_restores_state_before_any_load_or_manual_change(
    spark, frame, folder
):
    source_dir = data_folder("sf0.001")
    change_log = Table(folder / "raw")
    changes_df = Archive(spark, source_dir).table("daily_sales_changes")
    list(replay_into(change_log, changes_df))
    with stop_before_writing("sales", after=2):
        CleanSales(folder / "clean").follow(change_log, every=None)
    clean = CleanSales(folder / "clean")
    restored_table = Table(folder / "copy")
    clean.follow(change_log, every=None)
    streamed_rows = to_multiset(clean.read())
    clean.delete("true")
    clean.insert(frame(SALE_SCHEMA, (date(2030, 1, 1), 1), (None, 2)))
    clean.insert(frame(SALE_SCHEMA, (date(2030, 1, 1), 3)))

    load_times = get_load_times(changes_df)
    assert [statement.kind for statement in clean.statements()] == ["load"] * 6 + [
        "delete",
        "insert",
        "insert",
    ]
    for restore_point in [*load_times, load_times[2] + timedelta(seconds=1)]:
        clean.restore(restore_point, restored_table)
        expected_sql = f"""
            SELECT sale_date, sale_amount FROM (
                SELECT DISTINCT ON (sale_date) * FROM sales_states WHERE loaded_at < '{restore_point}'
                ORDER BY loaded_at DESC, row_no DESC
            ) WHERE is_present"""
        assert_matches_sql(
            restored_table.read(), build_standalone_sql(expected_sql), source_dir
        )
    clean.restore(len(load_times) + 1, restored_table)
    assert to_multiset(restored_table.read()) == streamed_rows
    assert to_multiset(clean.read()) == to_multiset([(date(2030, 1, 1), 1)])


def test_restarted_stream_reads_only_unprocessed_batches(spark, folder):
    table, seen_rows = Table(folder / "a [b]"), []

    def append_and_stream(*batch_ids: int) -> None:
        for batch_id in batch_ids:
            table.append(batch_id, spark.range(batch_id, batch_id + 1))
        stream_table(
            table,
            "id long",
            lambda _, batch_df: seen_rows.extend(batch_df.collect()),
            folder / "state",
        )

    append_and_stream()
    append_and_stream(-5, 3, 19)
    write_file(
        table.increments.folder(3),
        "stray.parquet",
        "would fail the stream if it were read",
    )
    append_and_stream(20, 99, 100)
    append_and_stream(101, 110, 1000)
    append_and_stream()
    assert sorted(row.id for row in seen_rows) == table.batches()


def test_history_recovers_from_interruption_between_hub_and_dimension_writes(
    spark, folder, odd_sources
):
    def open_tables() -> FeedTables:
        return FeedTables(folder, feeds.CUSTOMERS, feeds.DIM_CUSTOMER)

    open_tables().backfill(Archive(spark, odd_sources))
    with stop_before_writing("food_dim_customer", after=1):
        open_tables().follow()
    assert len(open_tables().hub.batches()) > len(open_tables().history.batches())

    open_tables().follow()
    history_df = open_tables().history.read()
    expected_sql = get_expected_sql("food_stream_customer_history")
    assert_matches_sql(history_df, expected_sql, odd_sources, generated=["customer_hk"])
    with pytest.raises(ValueError, match="kept by a stream"):
        open_tables().refine()


@pytest.mark.parametrize("max_files", [None, 1])
def test_daily_bookings_include_late_files_without_double_counting(folder, max_files):
    exports_dir = folder / "exports"

    def write_export(filename: str, amount: str):
        booking = (
            f"b,h,city,c,name,,2024-01-01,2024-01-02,Suite,2,{amount},EUR,Confirmed\n"
        )
        return write_file(exports_dir, filename, f"{booking}{booking}cut off\n")

    write_export("new.csv", "")
    stream_daily_bookings(exports_dir, Table(folder / "gold"), max_files=max_files)
    assert to_multiset(Table(folder / "gold").read()) == to_multiset(
        [(date(2024, 1, 1), 1, None)]
    )

    os.utime(write_export("decades-old.csv", "-4.5"), (1, 1))
    write_export("newer.csv.gz", "1")
    with stop_before_writing("gold"):
        stream_daily_bookings(exports_dir, Table(folder / "gold"), max_files=max_files)
    stream_daily_bookings(exports_dir, Table(folder / "gold"), max_files=max_files)
    assert to_multiset(Table(folder / "gold").read()) == to_multiset(
        [(date(2024, 1, 1), 3, 6.0)]
    )
