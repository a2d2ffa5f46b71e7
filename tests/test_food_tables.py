"""Test idempotency, key stability, column tags and validation of the persisted food tables."""

import pytest

from martwright.operators.governance import get_column_tags
from martwright.plans.food import checks, feeds
from martwright.plans.food import queries as food
from martwright.plans.food.hubs import FeedTables, final_versions
from martwright.sources.archive import Archive
from martwright.sources.tables import Table
from tests.support import to_multiset, day, get_final_plan


@pytest.fixture
def archive(spark, odd_sources) -> Archive:
    return Archive(spark, odd_sources)


def test_hub_and_dimension_loads_are_idempotent_and_preserve_keys_and_tags(
    archive, folder
):
    def run_pipeline() -> FeedTables:
        tables = FeedTables(folder, feeds.CUSTOMERS, feeds.DIM_CUSTOMER)
        tables.backfill(archive)
        tables.refine()
        return tables

    first_run, rerun = run_pipeline(), run_pipeline()
    for name in ("landing", "rejected", "hub", "history"):
        assert to_multiset(getattr(rerun, name).log()) == to_multiset(
            getattr(first_run, name).log()
        )

    logged_keys = sorted(
        to_multiset(rerun.hub.log(), "customer_sk", "inserted_at", "customer_uid")
    )
    assert len(logged_keys) == rerun.hub.read().count()
    assert sorted(logged_keys, key=lambda row: row[1]) == logged_keys

    for df in (rerun.hub.read(), rerun.history.read(), rerun.masked_history()):
        assert get_column_tags(df.schema) == feeds.CUSTOMERS.tags
    single_pass_df = final_versions(archive, feeds.DIM_CUSTOMER)
    assert to_multiset(rerun.history.current(), *single_pass_df.columns) == to_multiset(
        single_pass_df
    )
    with pytest.raises(ValueError, match="not built by this stream"):
        rerun.follow()


def test_load_with_few_constrained_fields_is_validated_without_caching(archive):
    landing_df = feeds.ORDER_LINES.landed(archive)
    with feeds.ORDER_LINES.screened(landing_df) as (accepted_df, rejected_df):
        assert "InMemoryRelation" not in get_final_plan(accepted_df) + get_final_plan(
            rejected_df
        )
        accepted_rows = to_multiset(accepted_df, "row_no")
        rejected_rows = to_multiset(rejected_df, "row_no")
    assert (
        accepted_rows
        and rejected_rows
        and accepted_rows + rejected_rows == to_multiset(landing_df, "row_no")
    )


def test_inserts_only_valid_restaurants_and_applies_default_timestamp(archive, folder):
    landing_df = feeds.RESTAURANTS.landed(archive)
    table = Table(folder)
    truncate_exprs = [
        f"left({name}, 9) AS {name}"
        for name in ("activeflag", "openstatus", "locality")
    ]
    landing_df = landing_df.selectExpr(
        "* EXCEPT (activeflag, openstatus, locality)", *truncate_exprs
    )
    violations = checks.insert_valid_restaurants(table, landing_df, day(1))
    valid_count = landing_df.count() - len(to_multiset(violations, "row_no"))
    assert valid_count > 0
    assert to_multiset(table.read(), "refined_at") == {(day(1),): valid_count}
