from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.cgk import Embedding, PassageIndex, calibrate, find_nearest_passage
from martwright.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    create_documents,
    edit_distance,
    create_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset

ITEM_SCHEMA = "item_id long, text string"
SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=12)


def corrupt_item(item: str, num_edits: int, rng: Random) -> str:
    """Apply ``num_edits`` random word deletions, substitutions or insertions to an item."""
    words = item.split()
    for position in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        words[position : position + 1] = rng.choice(
            [[], ["other"], ["other", words[position]]]
        )
    return " ".join(words)


@settings(deadline=None, database=None, max_examples=300)
@given(SEQUENCES, SEQUENCES)
def test_nearest_passage_minimizes_edit_distance(item, words):
    distance, start, end = find_nearest_passage(np.array(item), np.array(words))
    assert (
        distance
        == edit_distance(item, words, anywhere=True)
        == edit_distance(item, words[start:end])
    )


def test_cgk_embedding_realigns_after_deletion():
    rng = np.random.default_rng(0)
    item, unrelated = rng.integers(2**64, size=(2, 41), dtype=np.uint64)
    windows = np.array([item[:40], np.delete(item, 2), unrelated[:40]])
    keys = Embedding.draw(40, 500, rng).keys(windows)
    assert np.mean(keys[:, 0] == keys[:, 1]) > 0.3
    assert not np.any(keys[:, 0] == keys[:, 2])


def test_higher_recall_or_more_edits_require_more_repetitions():
    repetitions = [
        calibrate(30, 35, *params, seed=0).repetitions
        for params in ((2, 0.9), (7, 0.9), (7, 0.99))
    ]
    assert repetitions == sorted(set(repetitions))
    with pytest.raises(ValueError, match="recall"):
        calibrate(5, 5, 5, 0.99, seed=0)


def test_search_meets_target_recall_at_edit_limit_without_false_positives():
    rng = Random(0)
    items = [generate_text(seed, 8 + seed) for seed in range(60)]
    index = PassageIndex(items, max_edit_rate=0.2, recall=0.99, min_words=5, seed=0)
    cases = [(n % 60, (8 + n % 60) // 5 + 3 * (n >= 600)) for n in range(720)]
    texts = [
        f"{generate_text(1000 + n, n % 7)} {corrupt_item(items[item_id], num_edits, rng)} {generate_text(2000 + n, n % 5)}"
        for n, (item_id, num_edits) in enumerate(cases)
    ]
    expected = {
        (n, item_id, distance)
        for n, (item_id, _) in enumerate(cases)
        if (distance := edit_distance(items[item_id].split(), texts[n].split(), True))
        <= (8 + item_id) // 5
    }
    actual = {
        (n, x.item, x.edit_distance)
        for n, matches in enumerate(index.search(texts))
        for x in matches
    }
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 580


@pytest.mark.parametrize("removed, added", [(1, 0), (0, 1), (1, 1)])
def test_search_tolerates_consecutive_edits_at_limit_in_any_position(removed, added):
    items = [
        generate_text(length, length) for length in (5, 10, 15, 24, 30, 38, 48, 60)
    ]
    index = PassageIndex(items, max_edit_rate=0.2, recall=0.99, min_words=5, seed=0)
    for item_id, words in enumerate(map(str.split, items)):
        num_edits = len(words) // 5
        # These copies are synthetically corrupted for the test.
        copies = [
            words[:position]
            + ["other"] * (num_edits * added)
            + words[position + num_edits * removed :]
            for position in range(len(words) - num_edits * removed + 1)
        ]
        texts = [
            f"{generate_text(n, n % 3)} {' '.join(x)} {generate_text(n, n % 4)}"
            for n, x in enumerate(copies)
        ]
        for text, matches in zip(texts, index.search(texts)):
            distance = edit_distance(words, text.split(), anywhere=True)
            assert (item_id, distance) in [(x.item, x.edit_distance) for x in matches]


@pytest.mark.parametrize("rate", [0, 0.2, 0.5])
def test_search_matches_brute_force_alignment(rate):
    rng = np.random.default_rng(0)
    items = [rng.integers(4, size=length) for length in range(1, 17)]
    texts = [rng.integers(4, size=n % 50) for n in range(150)]
    strings = [" ".join(map(str, words)) for words in items + texts]
    index = PassageIndex(strings[: len(items)], rate, recall=0, min_words=1, seed=0)
    for text, matches in zip(texts, index.search(strings[len(items) :])):
        nearest = [
            (n, len(item), *find_nearest_passage(item, text))
            for n, item in enumerate(items)
        ]
        assert matches == [
            (n, length, distance, 2 * start, 2 * end - 1)
            for n, length, distance, start, end in nearest
            if distance <= length * rate
        ]


def test_drops_documents_matching_item_with_deleted_span(spark, frame):
    words = generate_text(60, 60).split()
    benchmark_df = frame(ITEM_SCHEMA, (1, " ".join(words)))
    # The deletions in these copies are synthetic; the last is one word over the edit limit.
    copies = [words[:position] + words[position + 12 :] for position in range(49)] + [
        words[13:]
    ]
    docs_df = create_documents(spark, map(" ".join, copies)).coalesce(1)
    assert to_multiset(
        find_contamination(docs_df, benchmark_df), "doc_id"
    ) == to_multiset(zip(range(49)))
    assert to_multiset(
        drop_contaminated(docs_df, benchmark_df), "doc_id"
    ) == to_multiset(zip([49]))


@pytest.mark.parametrize("max_block_bytes", [10**6, 150])
def test_matches_ignore_case_and_punctuation_and_do_not_span_documents(
    spark, frame, max_block_bytes
):
    first = generate_text(1, 20)
    second = generate_text(2, 30)
    reformatted = first.upper().replace(" ", ",\n ")
    texts = [
        f"😀 so: {reformatted}! {second}",
        first[:50],
        first[50:],
        generate_text(3, 200),
        "too short",
    ]
    benchmark_df = frame(ITEM_SCHEMA, (7, first), (8, second), (9, "too short"))
    docs_df = create_documents(spark, texts).coalesce(1)
    matches = find_contamination(
        docs_df, benchmark_df, max_block_bytes=max_block_bytes
    ).collect()
    passages = {
        (x.doc_id, x.item_id, x.edit_distance, texts[0][x.start : x.end])
        for x in matches
    }
    assert passages == {(0, 7, 0, reformatted), (0, 8, 0, second)}
    clean_df = drop_contaminated(docs_df, benchmark_df, max_block_bytes=max_block_bytes)
    assert to_multiset(clean_df, "doc_id") == to_multiset(zip([1, 2, 3, 4]))


def test_handles_edge_case_rows_in_documents_and_benchmark(spark, frame):
    item = generate_text(9, 25)
    docs_df = create_edge_case_documents(spark, item).selectExpr("*", "1 AS item_id")
    benchmark_df = with_conflicting_columns(
        frame(ITEM_SCHEMA, (None, item), (None, item), (2, None), (3, ""))
    )
    matches = to_multiset(
        find_contamination(docs_df, benchmark_df), "doc_id", "item_id"
    )
    assert matches == to_multiset([(4, None), (4, None), (None, None), (6, None)])
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == to_multiset(
        docs_df.filter("doc_id < 4")
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == docs_df.count()
    assert find_contamination(docs_df.limit(0), benchmark_df).count() == 0
