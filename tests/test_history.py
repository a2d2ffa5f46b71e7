from datetime import date, datetime

import pytest

from martwright.operators.history import (
    compute_current_versions,
    compute_scd2_changes,
    summarize_scd2_integrity,
    join_as_of,
    compute_snapshot_changes,
)
from martwright.sources.tables import KeyedTable
from tests.support import to_multiset, day, get_final_plan

ROW_IMAGE_SCHEMA = "k int, v string, eff_start_ts timestamp_ntz"


@pytest.fixture
def dimension(frame, folder):
    """Return an SCD2 dimension builder that merges one load (a key-to-value dict) per day."""

    def build(*loads: dict) -> KeyedTable:
        table = KeyedTable(folder, ["k"], version="eff_start_ts")
        for batch_id, load in enumerate(loads, start=1):
            row_images = frame(
                ROW_IMAGE_SCHEMA,
                *((key, value, day(batch_id)) for key, value in load.items())
            )
            table.merge(
                batch_id, compute_scd2_changes(table.current(), row_images, ["k"])
            )
        return table

    return build


@pytest.fixture
def snapshot(frame, folder):
    """Return a table builder that snapshots one extract per day, starting on the 21st."""

    def build(*extracts: list, **options) -> KeyedTable:
        table = KeyedTable(folder, ["k"], version="opened_at")
        for batch_id, extract in enumerate(extracts, start=21):
            source = frame("k int, v string, at timestamp_ntz", *extract)
            changes = compute_snapshot_changes(
                table.current(), source, ["k"], "at", day(batch_id), **options
            )
            table.merge(batch_id, changes)
        return table

    return build


def test_reverted_value_creates_third_version(dimension):
    assert to_multiset(dimension({1: "A"}, {1: "B"}, {1: "A"}).read()) == to_multiset(
        [(1, "A", day(1), day(2), False), (1, "B", day(2), day(3), False)]
        + [(1, "A", day(3), None, True)]
    )


def test_unchanged_and_missing_keys_produce_no_changes(dimension):
    table = dimension({1: "A", 2: None, 3: "C"}, {1: "A", 2: ""})
    assert table.increment(2).isEmpty()
    assert to_multiset(table.read(), "v", "is_current_row") == to_multiset(
        [("A", True), (None, True), ("C", True)]
    )


def test_change_detection_treats_null_as_equal_to_type_sentinel(frame):
    schema = (
        "k int, a bigint, b decimal(4,2), c boolean, d date, eff_start_ts timestamp_ntz"
    )
    nulls_df = frame(schema, (1, None, None, None, None, day(1)))
    sentinels_df = frame(schema, (1, -1, 0, False, date(1900, 1, 1), day(2)))
    assert compute_scd2_changes(nulls_df, sentinels_df, ["k"]).isEmpty()


def test_single_pass_current_versions_match_incremental_merges(frame, dimension):
    loads = [
        {1: "A", 2: None, 3: "A"},
        {1: "B", 2: "", 3: ""},
        {1: "A", 3: None, 4: "D"},
    ]
    row_images = [
        (*item, day(n))
        for n, load in enumerate(loads, start=1)
        for item in load.items()
    ]
    expected = to_multiset(dimension(*loads).current(), "k", "v", "eff_start_ts")
    assert (
        to_multiset(
            compute_current_versions(frame(ROW_IMAGE_SCHEMA, *row_images), ["k"])
        )
        == expected
    )


def test_new_snapshot_version_requires_strictly_later_timestamp(snapshot):
    high_date = datetime(9999, 12, 31)
    table = snapshot(
        [(key, "old", day(5)) for key in (1, 2, 3, 4, None)] + [(5, "undated", None)],
        [
            (1, "passed", day(6)),
            (1, "new", day(7)),
            (2, "tied", day(5)),
            (3, "late", day(4)),
        ],
        open_end=high_date,
    )
    assert to_multiset(table.read(), "k", "v", "valid_from", "valid_to") == to_multiset(
        [(1, "old", day(5), day(7)), (1, "new", day(7), high_date)]
        + [(key, "old", day(5), high_date) for key in (2, 3, 4)]
    )


def test_snapshot_closes_deleted_key_and_adds_version_on_reinsert(snapshot):
    extract = [(1, "tag", day(5))]
    versions = snapshot(extract, [], [], extract, extract, close_missing=True).read()
    assert to_multiset(versions, "valid_from", "valid_to", "opened_at") == to_multiset(
        [(day(5), day(22), day(21)), (day(5), None, day(24))]
    )
    assert len(to_multiset(versions, "scd_id")) == 2


def test_as_of_join_matches_version_valid_at_event_time(frame, snapshot):
    history = snapshot([(1, "a", day(2))], [(1, "b", day(4))]).read()
    events = [(1, day(1)), (1, day(2)), (1, day(4)), (1, None), (None, day(3))]
    joined = join_as_of(frame("k int, t timestamp_ntz", *events), history, ["k"], "t")
    assert to_multiset(joined, "t", "in_force.v", "newest.v") == to_multiset(
        [(day(1), None, "b"), (day(2), "a", "b"), (day(4), "b", "b")]
        + [(None, None, "b"), (day(3), None, None)]
    )


def test_scd2_integrity_summary_counts_each_violation_type(frame):
    valid = [(1, 10, day(1), day(2), False), (1, 11, day(2), None, True)]
    gap = [(2, 20, day(1), day(2), False), (2, 21, day(3), None, True)]
    multiple_current = [(3, 30, day(1), None, True), (3, 30, day(2), None, True)]
    no_current = [(4, None, day(1), day(2), False)]
    schema = "k int, hk int, eff_start_ts timestamp_ntz, eff_end_ts timestamp_ntz, is_current_row boolean"

    def summarize(*versions):
        return tuple(
            summarize_scd2_integrity(frame(schema, *versions), "k", "hk").first()
        )

    assert summarize() == (0, 0, 0, 0, 0, 0, 0, True)
    assert summarize(*valid) == (1, 2, 1, 0, 0, 0, 0, True)
    assert summarize(*valid, *gap, *multiple_current, *no_current) == (
        4,
        7,
        4,
        2,
        1,
        1,
        3,
        False,
    )


def test_integrity_checks_are_aggregated_before_union(dimension):
    versions = dimension({1: "a", 2: "a"}, {1: "b"}).read()
    with_hash_key = versions.selectExpr("*", "xxhash64(k, eff_start_ts) AS hk")
    report = summarize_scd2_integrity(with_hash_key, "k", "hk")
    _, plan_below_union = get_final_plan(report).split("Union", 1)
    assert plan_below_union.count("HashAggregate(keys=[], functions=[count(1)]") == 7
    assert to_multiset(report) == to_multiset([(2, 3, 2, 0, 0, 0, 0, True)])
