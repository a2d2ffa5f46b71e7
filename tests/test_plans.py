"""Test physical plan properties that determine how the reports scale."""

import re
from types import SimpleNamespace

import pytest

from martwright.plans.food import queries as food
from martwright.plans.hotel import queries as hotel
from martwright.plans.movie import queries as movie
from martwright.plans.rental import models as rental_models
from martwright.plans.rental import queries as rental
from martwright.plans.results import count_table_rows
from martwright.sources.archive import Archive
from tests.support import to_multiset, data_folder, get_final_plan


@pytest.fixture
def plan_of(spark):
    """Return a function that renders a query's physical plan with auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    session.conf.set("spark.sql.debug.maxToStringFields", 1_000)

    def get_physical_plan(query) -> str:
        result = query(session, data_folder("sf0.001"))
        return result._jdf.queryExecution().executedPlan().toString()

    return get_physical_plan


@pytest.mark.parametrize(
    "query",
    [
        food.fact_gaps,
        food.orphan_check,
        food.revenue_by_market,
        hotel.bronze_audit,
        movie.quality_report,
        movie.rating_model,
        rental.revenue_by_segment,
    ],
)
def test_plans_avoid_python_udfs_and_cartesian_or_nested_loop_joins(plan_of, query):
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan_of(query))


def test_yearly_kpis_prunes_columns_pushes_down_filters_and_forces_no_broadcast(
    plan_of,
):
    plan = plan_of(food.yearly_kpis)
    scans = [
        set(re.findall(r"(\w+):", read_schema))
        for read_schema in re.findall(r"ReadSchema: (.*)", plan)
    ]
    ingestion_cols = {"row_no", "loaded_at"}
    assert {*ingestion_cols, "orderitemid", "orderid", "menuid", "subtotal"} in scans
    assert {
        *ingestion_cols,
        "orderid",
        "customerid",
        "restaurantid",
        "orderdate",
    } in scans
    assert {*ingestion_cols, "feed", "addressid", "customerid", "primaryflag"} in scans
    assert {"feed", "customerid", "name"} in scans
    assert "EqualTo(feed,menu)" in plan
    assert "BroadcastExchange" not in plan


def test_high_water_mark_filters_without_shuffle(plan_of):
    plan = plan_of(rental.stays_by_flag)
    assert "hashpartitioning" not in plan
    assert "EqualTo(nights_booked,1)" in plan


@pytest.mark.parametrize(
    "query", [hotel.top_cities, movie.top_rated, movie.user_engagement]
)
def test_top_n_queries_avoid_global_sort(plan_of, query):
    plan = plan_of(query)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "query", [hotel.bronze_audit, hotel.booking_mix, food.approximate_kpis]
)
def test_multiple_aggregations_share_one_scan(plan_of, query):
    assert plan_of(query).count("FileScan") == 1


def test_listings_and_hosts_are_never_broadcast(spark, odd_sources):
    sources = Archive(spark, odd_sources)
    silver = {
        entity.name: entity.silver(entity.staged(sources))
        for entity in rental_models.ENTITIES
    }
    assert "Broadcast" not in get_final_plan(rental_models.wide(silver))
    assert "Broadcast" not in get_final_plan(rental_models.DIM_HOSTS.visible(silver))


def test_row_counts_are_aggregated_before_union(spark):
    layers = {"gold": {"full": spark.range(5), "empty": spark.range(5).where("id < 0")}}
    counts = count_table_rows(SimpleNamespace(spark=spark, layers=lambda: layers))
    plan_above_union, _ = get_final_plan(counts).split("Union", 1)
    assert "Aggregate" not in plan_above_union
    assert to_multiset(counts) == to_multiset(
        [("gold", "full", 5), ("gold", "empty", 0)]
    )
