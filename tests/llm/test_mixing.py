import math
import re
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col

from martwright.llm.mixing import MixConfig, mix_sources, plan_mix, source_targets
from martwright.llm.prefix_sums import with_exclusive_prefix_sum
from tests.llm.corpus import create_edge_case_documents
from tests.support import to_multiset, get_final_plan

ROW_SCHEMA = "doc_id long, source string, text string"
RECIPE = MixConfig(weights=(5, 2, 1), total=1.5, max_repeats=2)


def reference_target_sizes(
    sizes: dict, weights: dict, total_ratio: float, max_repeats: float
) -> dict:
    capped = {}
    while True:
        uncapped = sizes.keys() - capped.keys()
        remaining, total_weight = total_ratio * sum(sizes.values()) - sum(
            capped.values()
        ), sum(map(weights.get, uncapped))
        targets = {name: remaining * weights[name] / total_weight for name in uncapped}
        newly_capped = {
            name: max_repeats * sizes[name]
            for name in uncapped
            if targets[name] > max_repeats * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


@pytest.mark.parametrize("total", [0.5, 1.5, 3])
def test_targets_are_proportional_to_weights_up_to_repeat_cap(frame, total):
    sizes = {
        "": 7,
        "B": 5000,
        "a": 0,
        "b10": 90,
        "b9": 400,
        "￿": 800,
        "😀": 3000,
        None: 650,
    }
    weights = dict(zip(sizes, (5, 2, 1) * 3))
    sources_df = frame("source string, source_size long", *reversed(sizes.items()))
    targets_df = source_targets(sources_df, MixConfig((5, 2, 1), total)).select(
        "source", "target"
    )
    assert dict(targets_df.collect()) == pytest.approx(
        reference_target_sizes(sizes, weights, total, 2)
    )


def test_named_weights_exclude_unlisted_sources(frame):
    sources_df = frame(
        "source string, source_size long", ("a", 100), (None, 100), ("c", 200)
    )
    targets_df = source_targets(sources_df, MixConfig({"a": 3, None: 1}, total=0.5))
    assert dict(targets_df.select("source", "target").collect()) == {
        "a": 150,
        None: 50,
        "c": 0,
    }


def test_copy_counts_round_sampling_rate_and_meet_source_targets(frame):
    rng = Random(0)
    rows = [
        (n, "aabcd"[n % 5], "w " * int(rng.lognormvariate(3, 1))) for n in range(3000)
    ]
    docs_df = frame(ROW_SCHEMA, *rows)
    plan_df = plan_mix(docs_df, RECIPE)
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        sampling_rate = source_rows[0].target / source_rows[0].source_size
        assert {row.copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 1.001
        )
        assert abs(
            sum(row.taken for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)

    assert to_multiset(plan_mix(docs_df.repartition(5), RECIPE)) == to_multiset(plan_df)
    expected = [
        (x.doc_id, n + 1)
        for source_rows in rows_by_source.values()
        for x in source_rows
        for n in range(x.copies)
    ]
    mixed_df = mix_sources(docs_df, RECIPE)
    assert to_multiset(mixed_df, "doc_id", "copy_no") == to_multiset(expected)
    assert not re.search("Python|Pandas|Arrow", get_final_plan(mixed_df))


def test_plans_and_mixes_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark)
    config = MixConfig((1,), total=2)
    assert to_multiset(
        plan_mix(docs_df, config), "doc_id", "size", "copies"
    ) == to_multiset(
        [
            (1, 0, 0),
            (2, 0, 2),
            (3, 0, 0),
            (4, 30, 2),
            (4, 30, 2),
            (None, 30, 2),
            (6, 250_001, 2),
        ]
    )
    mixed_df = mix_sources(docs_df, config)
    assert mixed_df.columns == [*docs_df.columns, "copy_no"]
    assert to_multiset(mixed_df, "doc_id") == {(2,): 2, (4,): 4, (None,): 2, (6,): 2}
    assert (
        plan_mix(docs_df.limit(0), config).count()
        == mix_sources(docs_df.limit(0), config).count()
        == 0
    )


def test_blockwise_prefix_sum_matches_single_window(spark):
    df = spark.range(500).selectExpr(
        "id", "nullif(id % 3, 0) AS g", "id div 40 AS block"
    )
    prefix_sums_df = with_exclusive_prefix_sum(
        df, "before", col("id"), ["g"], ["block"], ["id"]
    )
    assert to_multiset(prefix_sums_df, "id", "before") == to_multiset(
        (n, sum(range(n % 3, n, 3))) for n in range(500)
    )
