"""Restart and idempotency tests: each warehouse is interrupted mid-run, resumed, then rerun."""

import json
import re
from datetime import timedelta
from martwright.plans.expected import get_expected_sql
from martwright.plans.movie.models import Staging
from martwright.plans.movie.warehouse import run_movie_warehouse
from martwright.plans.rental.warehouse import run_rental_warehouse
from martwright.plans.results import count_table_rows
from martwright.sources.archive import Archive
from martwright.sources.csv_files import write_seed
from tests.odd_sources import LOAD_TIMES
from tests.support import assert_matches_sql, stop_before_writing


def run_with_restarts(run_warehouse, load_times, stop_tables):
    """Interrupt each load before it writes its table in `stop_tables`, then rerun it to completion.

    Return the result of one extra run, a day after the last load time.
    """
    for load_time, table_name in zip(load_times, stop_tables, strict=True):
        with stop_before_writing(table_name):
            run_warehouse(load_time)
        run_warehouse(load_time)
    return run_warehouse(load_time + timedelta(days=1))


def assert_row_counts_match(warehouse, sql_name: str, source_dir: str) -> None:
    assert_matches_sql(
        count_table_rows(warehouse), get_expected_sql(sql_name), source_dir
    )


def test_rental_warehouse_backfill_recovers_from_interruptions(
    spark, folder, odd_sources
):
    sources = Archive(spark, odd_sources)
    for table_name, num_commits in (
        ("silver/host", 0),
        ("rental_dim_hosts", 1),
        ("rental_fact", 0),
    ):
        with stop_before_writing(table_name, after=num_commits):
            run_rental_warehouse(sources, folder.path)
    run_rental_warehouse(sources, folder.path)
    warehouse = run_rental_warehouse(sources, folder.path)

    assert_row_counts_match(warehouse, "rental_warehouse_build", odd_sources)
    hosts_df = warehouse.snapshots["rental_dim_hosts"].read()
    generated_cols = ["opened_at", "scd_id"]
    assert_matches_sql(
        hosts_df, get_expected_sql("rental_dim_hosts"), odd_sources, generated_cols
    )


def test_movie_warehouse_recovers_from_interruptions(spark, folder, odd_sources):
    sources = Archive(spark, odd_sources)
    releases_path = (folder / "releases").path
    write_seed(Staging(sources).releases(), releases_path)

    def run_warehouse(load_time):
        return run_movie_warehouse(
            sources, releases_path, (folder / "movie").path, load_time
        )

    stop_tables = ["movie_fact_ratings", "movie_tag_snapshot", "movie_release_mart"]
    warehouse = run_with_restarts(run_warehouse, LOAD_TIMES, stop_tables)
    assert_row_counts_match(warehouse, "movie_warehouse_build", odd_sources)
    results_df = warehouse.test_results.read()
    assert_matches_sql(
        results_df, get_expected_sql("movie_quality_report"), odd_sources
    )
