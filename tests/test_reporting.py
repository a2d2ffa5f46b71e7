from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import asc, desc

from martwright.operators.calendar import build_date_dimension, build_date_spine
from martwright.operators.metrics import add_period_deltas, compute_revenue_kpis, top_k
from martwright.plans.food import reports
from martwright.plans.movie.analyses import get_top_rated_movies
from tests.support import to_multiset

AS_OF = date(2024, 2, 29)


@pytest.mark.parametrize(
    "times, first_day, days",
    [
        ([datetime(2024, 2, 27, 23), None, datetime(2030, 1, 1)], date(2024, 2, 27), 3),
        ([None], date(2019, 2, 28), 1828),
        ([datetime(2024, 3, 1)], None, 0),
        ([datetime(1970, 1, 1)], date(1970, 1, 1), 19_783),
    ],
)
def test_date_spine_starts_at_earliest_date(frame, times, first_day, days):
    spine_df = build_date_spine(frame("t timestamp_ntz", *zip(times)), "t", AS_OF)
    assert to_multiset(spine_df) == to_multiset(
        (first_day + timedelta(offset),) for offset in range(days)
    )


def test_date_spine_is_truncated_to_explicit_limit(frame):
    spine_df = build_date_spine(
        frame("t timestamp_ntz", (datetime(1970, 1, 1),)), "t", AS_OF, 10_000
    )
    assert to_multiset(spine_df) == to_multiset(
        (date(1970, 1, 1) + timedelta(offset),) for offset in range(10_000)
    )


def test_top_rated_movies_require_101_ratings_and_are_limited_to_20(spark):
    movies_df = spark.range(25).selectExpr(
        "id AS movie_id", "string(id) AS movie_title"
    )
    ratings_df = movies_df.selectExpr(
        "movie_id",
        "movie_id / 5 AS rating",
        "explode(sequence(1, if(movie_id = 24, 100, 101)))",
    )
    ranking = to_multiset(
        get_top_rated_movies(ratings_df, movies_df), "place", "movie_id"
    )
    assert ranking == to_multiset((rank, 24 - rank) for rank in range(1, 21))


def test_date_dimension_key_and_attributes_are_independent_of_start_date(frame):
    def get_sunday_row(start_time: datetime):
        date_dim_df = build_date_dimension(
            frame("t timestamp_ntz", (start_time,)), "t", AS_OF
        )
        return date_dim_df.filter("calendar_date = '2023-01-01'").first()

    assert get_sunday_row(datetime(2023, 1, 1)) == get_sunday_row(datetime(2020, 5, 5))
    assert get_sunday_row(datetime(2023, 1, 1))[2:] == (2023, 1, 1, 52, 1, 0, 1, "Sun")


def test_revenue_kpis_average_over_orders_and_all_line_items(frame):
    line_items = [
        (1, 1, Decimal("0.05")),
        (1, 1, None),
        (1, 2, Decimal("0.20")),
        (2, 3, None),
    ]
    kpis_df = compute_revenue_kpis(
        frame("g int, order_id int, subtotal decimal(14,2)", *line_items), ["g"]
    )
    expected_kpis = (
        Decimal("0.25"),
        2,
        Decimal("0.13"),
        Decimal("0.08"),
        Decimal("0.20"),
    )
    assert to_multiset(kpis_df) == to_multiset(
        [(1, *expected_kpis), (2, None, 1, None, None, None)]
    )


def test_period_delta_is_null_when_previous_period_is_missing(frame):
    yearly_df = frame("year int, m int", (2020, 1), (2021, 5), (2023, 9))
    deltas_df = add_period_deltas(yearly_df, "year", ["m"])
    assert to_multiset(deltas_df, "year", "m_delta") == to_multiset(
        [(2020, None), (2021, 4), (2023, None)]
    )


def test_top_k_ranks_rows_and_breaks_ties(frame):
    df = frame("name string, m int", ("c", 5), ("a", 1), ("b", 5))
    assert to_multiset(top_k(df, 2, desc("m"), asc("name"))) == to_multiset(
        [(1, "b", 5), (2, "c", 5)]
    )


@pytest.mark.parametrize(
    "year, month, leaders",
    [
        (None, None, ["late"]),
        (None, 3, ["big", "small"]),
        (2025, None, ["next"]),
        (2024, 4, []),
    ],
)
def test_top_restaurants_default_to_latest_year_with_deliveries(
    frame, year, month, leaders
):
    line_items_df = frame(
        "year int, month int, delivery_status string, restaurant_name string, "
        "order_id int, subtotal decimal(14,2)",
        (2024, 3, "Delivered", "small", 1, 1),
        (2024, 3, None, "big", 2, 9),
        (2024, 7, "Failed", "late", 3, 1),
        (2025, 1, "Failed", "next", 4, 1),
    )
    top_df = reports.get_top_restaurants(
        compute_revenue_kpis(line_items_df, line_items_df.columns[:4]), year, month
    )
    assert to_multiset(top_df, "place", "restaurant_name") == to_multiset(
        enumerate(leaders, start=1)
    )
