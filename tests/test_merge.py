from random import Random

import pytest

from martwright.operators.keys import assign_sequence_keys
from martwright.operators.merge import (
    delete_where,
    upsert,
    upsert_all_loads,
    compute_upsert_changes,
)
from tests.support import to_multiset

ROW_SCHEMA = "k int, a string, b string"


def test_upsert_overwrites_with_nulls_inserts_and_keeps_unmatched_rows(frame):
    target = frame(ROW_SCHEMA, (1, "a", "b"), (2, "a", "b"))
    source = frame(ROW_SCHEMA, (2, None, "x"), (3, "n", "n"))
    merged = upsert(target, source, ["k"])
    assert to_multiset(merged) == to_multiset(
        [(1, "a", "b"), (2, None, "x"), (3, "n", "n")]
    )
    assert to_multiset(upsert(merged, source, ["k"])) == to_multiset(merged)


def test_null_keys_never_match(frame):
    df = frame(ROW_SCHEMA, (None, "a", "b"))
    assert upsert(df, df.union(df), ["k"]).count() == 3


def test_duplicate_merge_keys_require_order_by(frame):
    source = frame(ROW_SCHEMA, (1, "2", "new"), (1, "1", "old"), (1, None, "undated"))
    assert to_multiset(upsert(None, source, ["k"], order_by=["a"])) == to_multiset(
        [(1, "2", "new")]
    )
    with pytest.raises(Exception, match="repeated merge key"):
        upsert(None, source, ["k"]).count()


def test_insert_only_columns_are_not_updated_even_when_null(frame):
    source = frame(ROW_SCHEMA, (1, "x", "x"), (2, "y", "y"))
    merged = upsert(frame(ROW_SCHEMA, (1, None, "b")), source, ["k"], fixed=["a"])
    assert to_multiset(merged) == to_multiset([(1, None, "x"), (2, "y", "y")])


def test_upsert_changes_skip_rows_with_unchanged_compare_columns(frame):
    target = frame(ROW_SCHEMA, (1, None, "old"), (2, None, "old"))
    source = frame(ROW_SCHEMA, (1, None, "new"), (2, "", "new"), (3, None, "new"))
    changes = compute_upsert_changes(target, source, ["k"], compare=["a"])
    assert to_multiset(changes) == to_multiset([(2, "", "new"), (3, None, "new")])


def test_upsert_matches_full_composite_key_and_preserves_target_only_columns(frame):
    target = frame(f"{ROW_SCHEMA}, `own column` int", (1, "p", "old", 7))
    merged = upsert(
        target, frame(ROW_SCHEMA, (1, "p", "new"), (1, "q", "new")), ["k", "a"]
    )
    assert to_multiset(merged) == to_multiset(
        [(1, "p", "new", 7), (1, "q", "new", None)]
    )


def test_upsert_all_loads_matches_sequential_upserts(frame):
    rng = Random(3)
    rows = [
        (
            rng.randrange(9),
            rng.choice(["x", "y", None]),
            str(seq_num),
            seq_num % 4,
            seq_num,
        )
        for seq_num in rng.sample(range(-50, 50), 60)
    ]
    expected = {}
    for load_id in range(4):
        latest_by_key = {
            row[0]: row
            for row in sorted(rows, key=lambda row: row[4])
            if row[3] == load_id
        }
        expected |= {
            k: (k, expected.get(k, row)[1], row[2]) for k, row in latest_by_key.items()
        }

    loads = frame(f"{ROW_SCHEMA}, load int, serial int", *rows)
    assert to_multiset(
        upsert_all_loads(loads, ["k"], "load", "serial", ["a"])
    ) == to_multiset(expected.values())


def test_delete_keeps_rows_whose_condition_is_null(frame):
    df = frame("x int", (1,), (2,), (None,))
    assert to_multiset(delete_where(df, "x = 1")) == to_multiset([(2,), (None,)])


def test_sequence_keys_are_unique_stable_and_increase_across_loads(spark, frame):
    first_load = assign_sequence_keys(spark.range(500), ["id"], "sk", block=0, lanes=7)
    old_keys = {row.id: row.sk for row in first_load.collect()}
    assert len(set(old_keys.values())) == 500 and min(old_keys.values()) >= 1

    shuffled = spark.range(500).repartition(5)
    assert to_multiset(
        assign_sequence_keys(shuffled, ["id"], "sk", block=0, lanes=7)
    ) == to_multiset(first_load)

    second_load = frame(
        "id bigint, sk bigint", (3, old_keys[3]), (500, None), (501, None)
    )
    new_keys = {
        row.id: row.sk
        for row in assign_sequence_keys(second_load, ["id"], "sk", block=1).collect()
    }
    assert new_keys.pop(3) == old_keys[3]
    assert len(set(new_keys.values())) == 2 and min(new_keys.values()) > max(
        old_keys.values()
    )
