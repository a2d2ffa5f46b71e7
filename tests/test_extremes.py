"""Test edge cases: missing rows or loads, and code paths specific to large or long-lived tables."""

import pyarrow as pa
import pyarrow.parquet as pq
from martwright.plans.movie import biases, models
from martwright.sources import tables
from martwright.sources.archive import Archive
from tests.support import to_multiset


def test_biases_are_unchanged_above_broadcast_threshold(
    spark, odd_sources, monkeypatch
):
    pairs = biases.rating_pairs(models.Staging(Archive(spark, odd_sources)).ratings())

    def fit_user_biases():
        user_biases = biases.BiasModel.fit(pairs, **biases.PREDICTIVE_FIT_PARAMS).users
        return to_multiset(user_biases, "user_id", "round(user_bias, 9)")

    broadcast_result = fit_user_biases()
    monkeypatch.setattr(biases, "MAX_BROADCAST_BIASES", 0)
    assert fit_user_biases() == broadcast_result
