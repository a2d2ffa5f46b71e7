import pytest

from martwright.operators import joins
from martwright.operators.frames import aggregate
from martwright.operators.joins import (
    JoinSpec,
    left_join_children,
    lookup_join,
    build_wide_table,
)
from tests.support import to_multiset, get_final_plan


@pytest.fixture
def hot_rows(spark):
    """Return a DataFrame with a third of its rows on one key and an 8 KB AQE skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    return session.range(0, 30_000, 1, 8).selectExpr("if(id % 3 = 0, 0, id) AS k", "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(
    hot_rows, how
):
    lookup_df = aggregate(hot_rows.filter("k % 2 = 0"), ["k"], "max(id) AS newest")
    aggregated_df = aggregate(
        lookup_join(hot_rows, lookup_df, ["k"], how), ["k"], "sum(id)"
    )
    assert "skew=true" in get_final_plan(aggregated_df)


def test_left_join_children_splits_skewed_partition(hot_rows):
    parents = hot_rows.sparkSession.range(10).toDF("k")
    assert "skew=true" in get_final_plan(left_join_children(parents, hot_rows, ["k"]))


def test_left_join_children_matches_standard_left_join(frame):
    parents = frame("k int, p string", (1, "a"), (1, "b"), (2, "c"), (None, "d"))
    children = frame("k int, c string", (1, "x"), (1, "x"), (3, "y"), (None, "z"))
    expected = to_multiset(parents.join(children, "k", "left"))
    assert to_multiset(left_join_children(parents, children, ["k"])) == expected


def test_wide_table_can_use_join_key_from_earlier_join(frame):
    tables = {
        "middle": frame("id int, owner int, unused int", (1, 7, 0), (2, 8, 0)),
        "outer": frame("owner int, name string", (7, "seven")),
    }
    join_specs = [
        JoinSpec("middle", ["k"], ["owner"], renames={"id": "k"}),
        JoinSpec("outer", ["owner"], ["name"]),
    ]
    wide_df = build_wide_table(frame("k int", (1,), (2,), (None,)), tables, join_specs)
    assert to_multiset(wide_df) == to_multiset(
        [(1, 7, "seven"), (2, 8, None), (None, None, None)]
    )


def test_summary_above_row_limit_gets_no_broadcast_hint(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_SUMMARY_ROWS", 5)
    small_df = spark.range(5)
    large_df = spark.range(6)
    assert to_multiset(joins.broadcast_if_small(small_df)) == to_multiset(small_df)
    assert joins.broadcast_if_small(small_df) is not small_df
    assert joins.broadcast_if_small(large_df) is large_df
