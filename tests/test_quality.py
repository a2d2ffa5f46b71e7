import pytest

from martwright.functions.parsing import read_whole
from martwright.operators import quality
from martwright.operators.constraints import Field, conform_rows, get_rejected_rows
from martwright.operators.governance import (
    PHONE_MASK,
    get_column_tags,
    mask_columns,
    tag_columns,
)
from martwright.operators.quality import DataQualityError, ModelChecks
from martwright.sources.tables import KeyedTable
from tests.support import to_multiset

FIELDS = [
    Field("id", "key", read_whole, required=True),
    Field("size", "size", read_whole, strict=True),
    Field("note", "note", max_length=2),
]


def test_every_row_is_either_conformed_or_rejected_with_its_violations(frame):
    raw_df = frame(
        "id string, size string, note string, line int",
        ("1.0", None, "🙂🙂", 1),
        (None, "x", "abc", 2),
        ("x", "2", None, 3),
    )
    conformed_df = conform_rows(
        raw_df, FIELDS, keep=["line"], defaults={"origin": "'feed'"}
    )
    assert to_multiset(conformed_df) == to_multiset([(1, None, "🙂🙂", 1, "feed")])
    assert to_multiset(
        get_rejected_rows(raw_df, FIELDS), "line", "inline(violations)"
    ) == to_multiset(
        [
            (2, "id", "null", None),
            (2, "size", "unreadable", "x"),
            (2, "note", "too_long", "abc"),
            (3, "id", "unreadable", "x"),
        ]
    )


def test_fields_without_constraints_reject_nothing(frame):
    raw_df = frame("id string", ("x",))
    unconstrained_fields = [Field("id", "key", read_whole)]
    assert to_multiset(conform_rows(raw_df, unconstrained_fields)) == to_multiset(
        [(None,)]
    )
    assert get_rejected_rows(raw_df, unconstrained_fields).isEmpty()


def test_quality_report_counts_failing_rows_per_check(frame):
    df = frame(
        "k int, v int", (1, 5), (1, None), (9, 1), (9, 2), (None, None), (None, 3)
    )
    model_checks = ModelChecks("m", df)
    checks = [
        model_checks.not_null("k"),
        model_checks.no_nulls(),
        model_checks.at_least("v", 1),
        model_checks.unique("k"),
        model_checks.relationship("k", frame("id int", (1,), (1,), (None,)), "id"),
    ]
    expected_failures = {
        "not_null": 2,
        "no_nulls": 3,
        "at_least": 0,
        "unique": 2,
        "relationships": 2,
    }
    assert {
        check.test_name: check.failing_rows().count() for check in checks
    } == expected_failures
    report = to_multiset(
        quality.build_quality_report(checks), "test_name", "failures", "should_error"
    )
    assert report == to_multiset(
        (name, count, count > 0) for name, count in expected_failures.items()
    )


def test_warnings_are_logged_and_errors_raised(frame, caplog):
    df = frame("v int", (None,))
    quality.enforce_quality(
        quality.build_quality_report([ModelChecks("m", df, quality.WARN).not_null("v")])
    )
    assert "not_null on m.v: 1 failures" in caplog.text
    with pytest.raises(DataQualityError, match="not_null on m.v"):
        quality.enforce_quality(
            quality.build_quality_report([ModelChecks("m", df).not_null("v")])
        )


def test_profiling_excludes_nan_from_null_counts_and_includes_empty_tables(frame):
    tables = {
        "full": frame("x double", (None,), (float("nan"),)),
        "empty": frame("y date"),
    }
    assert to_multiset(quality.profile_tables(tables)) == to_multiset(
        [("full", "x", 1, "double", 2, 1), ("empty", "y", 1, "date", 0, 0)]
    )


def test_unknown_tag_or_mask_column_raises(frame):
    df = frame("phone string")
    with pytest.raises(ValueError, match="SECRET"):
        tag_columns(df, {"phone": "SECRET"})
    with pytest.raises(ValueError, match="fone"):
        mask_columns(df, {"fone": PHONE_MASK})


def test_merges_preserve_tags_and_masking_leaves_stored_values_unchanged(frame, folder):
    # The phone numbers are synthetic test data.
    schema = "k int, phone string"
    tags = {"phone": "PII"}
    KeyedTable(folder, ["k"]).merge(
        1, tag_columns(frame(schema, (1, "555-0100")), tags)
    )
    KeyedTable(folder, ["k"]).merge(2, frame(schema, (1, "555-0101"), (2, None)))

    stored_df = KeyedTable(folder, ["k"]).read()
    masked_df = mask_columns(stored_df, {"phone": PHONE_MASK})
    assert (
        get_column_tags(stored_df.schema) == get_column_tags(masked_df.schema) == tags
    )
    assert to_multiset(stored_df) == to_multiset([(1, "555-0101"), (2, None)])
    assert to_multiset(masked_df) == to_multiset([(1, PHONE_MASK), (2, PHONE_MASK)])
