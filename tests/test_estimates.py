"""Validate approximate queries and models against exact results, brute force or held-out data."""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from martwright.plans.expected import get_expected_sql, build_standalone_sql
from martwright.plans.food import estimates
from martwright.plans.food import queries as food
from martwright.plans.hotel import bookings, cancellations
from martwright.plans.hotel import queries as hotel
from martwright.plans.movie import biases, models, recommender
from martwright.plans.movie import queries as movie
from martwright.sources.archive import Archive, get_load_times, filter_by_load_time
from tests.support import to_multiset, data_folder, get_final_plan, run_duckdb_sql


def table(sql: str, source_dir: str) -> pd.DataFrame:
    columns, rows = run_duckdb_sql(build_standalone_sql(sql), source_dir)
    return pd.DataFrame(rows, columns=[name for name, _ in columns])


@pytest.fixture(params=["sample", "odd"])
def source_dir(request, odd_sources) -> str:
    return data_folder("sf0.1") if request.param == "sample" else odd_sources


def test_distinct_counts_are_within_five_percent(spark, source_dir):
    _, exact = run_duckdb_sql(get_expected_sql("exact_order_activity"), source_dir)
    estimated = {
        row[:3]: row[3:] for row in food.approximate_kpis(spark, source_dir).collect()
    }
    assert estimated == {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=2) for row in exact
    }


def test_distinct_counts_ignore_duplicates_and_row_order(spark):
    orders = spark.range(0, 50_000, 1, 1).selectExpr(
        "id AS order_id",
        "string(id) AS customer_uid_fk",
        "DATE'2025-01-01' AS ordered_at",
    )
    with_duplicates = orders.union(orders.where("order_id < 999")).repartition(3)
    expected, actual = (
        estimates.approximate_activity(df) for df in (orders, with_duplicates)
    )
    assert to_multiset(expected.drop("raw_rows")) == to_multiset(
        actual.drop("raw_rows")
    )


def test_quantiles_are_observed_totals_within_rank_tolerance(spark, source_dir):
    totals = defaultdict(list)
    totals_sql = (
        "SELECT restaurant_id_fk, order_total_inr FROM food_order_header ORDER BY 2"
    )
    for restaurant, total in run_duckdb_sql(
        build_standalone_sql(totals_sql), source_dir
    )[1]:
        if total is not None:
            totals[restaurant].append(total)

    rows = food.order_value_quantiles(spark, source_dir).collect()
    assert {row[0]: row.order_count for row in rows} == {
        key: len(totals[key]) for key in totals
    }
    for row in rows:
        sorted_totals = sorted(totals[row.restaurant_id_fk])
        tolerance = 0.01 * len(sorted_totals) + 1
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(sorted_totals, row[name]) + 1
            max_rank = bisect_right(sorted_totals, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(sorted_totals)
                <= max_rank + tolerance
            )


def test_adjusted_ratings_match_pandas_reference(spark, odd_sources):
    valid_ratings_sql = (
        "SELECT * FROM movie_fact_ratings WHERE rating BETWEEN 0.5 AND 5"
    )
    ratings = table(valid_ratings_sql, odd_sources).dropna(
        subset=["user_id", "movie_id"]
    )
    mean, user_bias = ratings.rating.mean(), 0.0

    def compute_damped_mean(residuals: pd.Series, keys: pd.Series) -> pd.Series:
        groups = residuals.groupby(keys)
        return groups.transform("sum") / (groups.transform("size") + 10)

    for _ in range(10):
        movie_bias = compute_damped_mean(
            ratings.rating - mean - user_bias, ratings.movie_id
        )
        user_bias = compute_damped_mean(
            ratings.rating - mean - movie_bias, ratings.user_id
        )
    per_movie = ratings.assign(adjusted=mean + movie_bias).groupby(
        "movie_id", as_index=False
    )
    expected = per_movie.agg({"rating": ["size", "mean"], "adjusted": "first"})
    actual = sorted(movie.adjusted_ratings(spark, odd_sources).collect())
    np.testing.assert_allclose(actual, expected.to_numpy(), rtol=1e-12)


def test_predicted_ratings_beat_movie_mean_baseline_on_last_load(spark):
    source_dir = data_folder("sf0.01")
    ratings = table(
        "SELECT * FROM movie_ratings WHERE rating BETWEEN 0.5 AND 5", source_dir
    )
    ratings = ratings.dropna(subset=["userid", "movieid"])
    is_last_load = ratings.loaded_at == ratings.loaded_at.max()
    held_out = (
        ratings[is_last_load]
        .groupby(["userid", "movieid"], as_index=False)
        .rating.mean()
    )
    movie_means = held_out.movieid.map(
        ratings[~is_last_load].groupby("movieid").rating.mean()
    )
    baseline = movie_means.fillna(ratings[~is_last_load].rating.mean())

    result = np.array(sorted(movie.rating_model(spark, source_dir).collect()))
    np.testing.assert_allclose(result[:, :3], held_out.to_numpy())
    predicted = result[:, 3]
    assert predicted.min() >= 0.5 and predicted.max() <= 5
    errors = [
        np.linalg.norm(estimate - held_out.rating) for estimate in (predicted, baseline)
    ]
    assert errors[0] < 0.95 * errors[1]


def test_predictions_avoid_target_leakage_and_handle_cold_start(spark, odd_sources):
    ratings = models.Staging(Archive(spark, odd_sources)).ratings()
    last_load = get_load_times(ratings)[-1]
    inverted_rating_expr = (
        f"if(loaded_at = TIMESTAMP_NTZ'{last_load}', 5.5 - rating, rating) AS rating"
    )
    columns = "user_id", "movie_id", "round(predicted_rating, 9)"
    expected = to_multiset(biases.predict_last_load(ratings), *columns)
    actual = biases.predict_last_load(
        ratings.selectExpr("* EXCEPT (rating)", inverted_rating_expr)
    )
    assert to_multiset(actual, *columns) == expected
    cold_start_predictions = biases.predict_last_load(
        filter_by_load_time(ratings, last_load)
    )
    assert to_multiset(cold_start_predictions, "predicted_rating") == {
        (2.75,): len(expected)
    }


def test_cancellation_model_meets_auc_threshold(spark):
    source_dir = data_folder("sf0.01")
    held_out_sql = """
        SELECT booking_id, check_in_date, booking_status = 'Cancelled' FROM hotel_booking_clean
        WHERE booking_status IS NOT NULL AND check_in_date >= DATE '2025-07-01'"""
    rows = hotel.cancellation_model(spark, source_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        run_duckdb_sql(build_standalone_sql(held_out_sql), source_dir)[1]
    )

    probabilities = np.array([row.cancel_probability for row in rows])
    is_cancelled = np.array([row.is_cancelled for row in rows])
    assert probabilities.min() >= 0 and probabilities.max() <= 1
    assert (
        np.sign(probabilities[is_cancelled, None] - probabilities[~is_cancelled]).mean()
        + 1
    ) / 2 >= 0.62


@pytest.mark.parametrize(
    "past, chance",
    [("false", 0.5), ("booking_status = 'Cancelled'", 1.0), ("true", None)],
)
def test_cancellation_model_handles_empty_single_class_and_full_training_sets(
    spark, odd_sources, past, chance
):
    clean_bookings = bookings.cleanse(
        bookings.read_archived_bronze(Archive(spark, odd_sources))
    )
    model_input = clean_bookings.where(f"check_in_date >= '2024-03-02' OR {past}")
    probabilities = [
        row[-1]
        for row in cancellations.predict_cancellations(
            model_input, date(2024, 3, 2)
        ).collect()
    ]
    assert probabilities and all(
        0 <= p <= 1 and chance in (None, p) for p in probabilities
    )


def test_recommendations_match_brute_force_ranking_of_unrated_movies(
    spark, odd_sources
):
    staging = models.Staging(Archive(spark, odd_sources))
    ratings = staging.ratings()
    movies = models.dim_movies(staging)
    model = recommender.PreferenceModel.fit(ratings, models.fact_scores(staging))
    rated_pairs = set(
        to_multiset(ratings.where("user_id IS NOT NULL"), "user_id", "movie_id")
    )
    affinity = {
        (user, theme): value for user, theme, value in model.affinities().collect()
    }
    catalog = to_multiset(
        model.catalog(movies),
        "movie_id",
        "theme",
        "movie_bias",
        recommender.TIE_BREAK_BUCKET_EXPR,
    )
    assert affinity

    expected = []
    for user in {user for user, _ in rated_pairs}:
        ranked = sorted(
            (-(bias + affinity.get((user, theme), 0)), tie_break_bucket, movie_id)
            for movie_id, theme, bias, tie_break_bucket in catalog
            if (user, movie_id) not in rated_pairs
        )
        expected += [
            (user, rank, entry[2]) for rank, entry in enumerate(ranked[:4], start=1)
        ]
    recommended = recommender.recommend(model, ratings, movies, n=4)
    assert to_multiset(recommended, "user_id", "place", "movie_id") == to_multiset(
        expected
    )


def test_ranking_partitions_scale_with_candidates_without_changing_results(
    spark, odd_sources, monkeypatch
):
    staging = models.Staging(Archive(spark, odd_sources))
    ratings = staging.ratings()
    movies = models.dim_movies(staging)
    model = recommender.PreferenceModel.fit(ratings, models.fact_scores(staging))
    expected = to_multiset(
        recommender.recommend(model, ratings, movies), "user_id", "place", "movie_id"
    )

    monkeypatch.setattr(recommender, "CANDIDATES_PER_TASK", ratings.count() // 10)
    actual = recommender.recommend(model, ratings, movies).select(
        "user_id", "place", "movie_id"
    )
    partition_counts = re.findall(
        r"hashpartitioning\(user_id#\w+, (\d+)\), REPARTITION", get_final_plan(actual)
    )
    assert partition_counts and min(map(int, partition_counts)) >= 30
    assert to_multiset(actual) == expected


def test_preferred_themes_have_positive_mean_residual_on_held_out_ratings(spark):
    staging = models.Staging(Archive(spark, data_folder("sf0.1")))
    *_, previous_load, last_load = get_load_times(staging.ratings())
    train_ratings = models.Staging(staging.sources, previous_load).ratings()
    model = recommender.PreferenceModel.fit(train_ratings, models.fact_scores(staging))

    held_out = model.biases.expect(
        biases.rating_pairs(filter_by_load_time(staging.ratings(), last_load))
    )
    preferred_theme_ratings = held_out.join(model.themes, "movie_id").join(
        model.affinities(), ["user_id", "theme"]
    )
    residuals = np.array(
        preferred_theme_ratings.selectExpr("stars / ratings - expected").collect()
    )
    assert residuals.mean() > 3 * residuals.std() / np.sqrt(len(residuals))


def test_each_tag_maps_to_a_distinct_feature(frame):
    scores = [(1, 1, 0.5), (2, 129, 0.5), (2, 2**40, 7.0), (3, None, 1.0)]
    schema = "movie_id bigint, tag_id bigint, relevance_score double"
    profiles = recommender.movie_profiles(frame(schema, *scores)).collect()
    assert {key: list(vector) for key, vector in profiles} == {
        1: [0.5, 0, 0],
        2: [0, 0.5, 1],
    }


def test_personalized_ranking_beats_movie_bias_baseline_on_held_out_ratings(spark):
    staging = models.Staging(Archive(spark, data_folder("sf0.1")))
    *_, previous_load, last_load = get_load_times(staging.ratings())
    train_ratings = models.Staging(staging.sources, previous_load).ratings()
    model = recommender.PreferenceModel.fit(train_ratings, models.fact_scores(staging))
    held_out = (
        biases.rating_pairs(filter_by_load_time(staging.ratings(), last_load))
        .join(model.pairs, biases.USER_MOVIE_KEY, "left_anti")
        .join(model.catalog(models.dim_movies(staging)), "movie_id")
        .join(model.affinities(), ["user_id", "theme"], "left")
        .selectExpr(
            "*",
            "stars / ratings AS given",
            "movie_bias + zeroifnull(affinity) AS appeal",
        )
        .toPandas()
    )
    pairs = held_out.merge(held_out, on="user_id").query("given_x > given_y")

    def compute_pairwise_accuracy(score_col: str) -> float:
        return (
            np.sign(pairs[f"{score_col}_x"] - pairs[f"{score_col}_y"]).mean() + 1
        ) / 2

    assert (
        compute_pairwise_accuracy("appeal")
        > compute_pairwise_accuracy("movie_bias")
        > 0.6
    )


def test_every_user_gets_ten_recommendations(spark):
    source_dir = data_folder("sf0.01")
    users = table(
        "SELECT DISTINCT userid FROM movie_ratings", source_dir
    ).userid.dropna()
    user_ranks = to_multiset(
        movie.recommendations(spark, source_dir), "user_id", "place"
    )
    assert user_ranks == to_multiset(
        (user, rank) for user in users for rank in range(1, 11)
    )
