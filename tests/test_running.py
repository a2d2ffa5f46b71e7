"""Tests for Spark session helpers, scratch folders and the CLI."""

from types import SimpleNamespace

import pytest

from martwright.cli import main
from martwright.plans.hotel.warehouse import HotelWarehouse
from martwright.session import run_concurrently, scratch_folder
from martwright.sources.archive import Archive
from tests.support import to_multiset, day, write_file


def fake_cluster_session(conf: dict):
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_folder_on_cluster_requires_shared_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_folder(session, "x").startswith("hdfs:///shared/martwright/x-")
    assert scratch_folder(session, "x") != scratch_folder(session, "x")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(fake_cluster_session({}), "x")


def test_concurrent_jobs_all_finish_before_a_failure_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]


def test_source_table_location_can_be_overridden(spark, folder):
    spark.range(2).write.parquet((folder / "physical").path)
    archive = Archive(
        spark, "unused", locations={"logical": (folder / "physical").path}
    )
    assert archive.table("logical").count() == 2


def test_cli_runs_warehouse_at_given_load_time(folder):
    # Synthetic booking record.
    booking = "b,h,oslo,c,name,,2024-01-01,2024-01-02,Suite,2,-120.50,EUR,CONFIRMD"
    stage_dir = folder / "stage"
    warehouse_dir = folder / "hotel"
    write_file(stage_dir, "initial/hotel/export.csv", f"header\n{booking}\n")
    main(
        [
            "hotel",
            "--stage",
            stage_dir.path,
            "--warehouse",
            warehouse_dir.path,
            "--clock",
            "2025-03-01T01+01",
        ]
    )

    tables = HotelWarehouse(warehouse_dir).tables
    assert to_multiset(tables["raw_bookings"].read(), "ingested_at") == to_multiset(
        [(day(1),)]
    )
    clean_rows = to_multiset(
        tables["booking_clean"].read(), "hotel_city", "total_amount", "booking_status"
    )
    assert clean_rows == to_multiset([("Oslo", 121.0, "Confirmed")])
