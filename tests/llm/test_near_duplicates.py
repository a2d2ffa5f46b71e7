from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.candidate_groups import group_by_shingle
from martwright.llm.components import connected_components
from martwright.llm.near_duplicates import (
    BLOCK_BYTES,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from martwright.llm.order_minhash import (
    ComparisonBlock,
    OrderMinHash,
    is_within_indel_distance,
    hash_shingle_occurrences,
)
from tests.llm.corpus import create_documents, create_edge_case_documents, generate_text
from tests.support import to_multiset


def longest_common_subsequence_length(left, right) -> int:
    row = [0] * (len(right) + 1)
    for left_token in left:
        prev_row, row = row, [0]
        for j, right_token in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_token == right_token
                else max(prev_row[j + 1], row[j])
            )
    return row[-1]


def reference_connected_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def brute_force_clusters(texts: list[str]) -> dict[int, int]:
    tokenized = [text.lower().split() for text in texts]
    shingles = [
        list(zip(*(tokens[n:] for n in range(5)))) or [tuple(tokens)]
        for tokens in tokenized
    ]

    def is_similar(left, right) -> bool:
        min_overlap = 4 * (len(left) + len(right)) / 9
        right_set = set(right)
        return (
            sum(x in right_set for x in left) >= min_overlap
            and longest_common_subsequence_length(left, right) >= min_overlap
        )

    pairs = combinations(range(len(texts)), 2)
    return reference_connected_components(
        range(len(texts)),
        [(a, b) for a, b in pairs if is_similar(shingles[a], shingles[b])],
    )


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [f"new{rng.random()}"][
            : rng.randint(0, 1)
        ]
    return " ".join(words)


SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=14)


@settings(deadline=None, database=None, max_examples=500)
@given(SEQUENCES, SEQUENCES)
def test_banded_alignment_is_exact_at_indel_threshold(left, right):
    indel_distance = (
        len(left) + len(right) - 2 * longest_common_subsequence_length(left, right)
    )
    assert is_within_indel_distance(np.array(left), np.array(right), indel_distance)
    assert not is_within_indel_distance(
        np.array(left), np.array(right), indel_distance - 1
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    minhash = OrderMinHash(sketches=2000)
    parts = [generate_text(seed, 300) for seed in range(2)]
    texts = [" ".join(parts), " ".join(reversed(parts)), " ".join(parts * 2)]
    original, swapped, doubled = minhash.shingles(pa.array(texts))
    sketch = minhash.sketch(hash_shingle_occurrences(original))
    for variant, expected_rate in ((swapped, 0.5), (doubled, 0.25)):
        collision_rate = np.mean(
            minhash.sketch(hash_shingle_occurrences(variant)) == sketch
        )
        assert collision_rate == pytest.approx(expected_rate, abs=0.05)
        assert not minhash.similar(original, variant)


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 100_000, 20_000])
def test_clusters_match_brute_force_for_any_block_size(spark, block_bytes):
    rng = Random(0)
    boilerplate = generate_text(99, 60)
    texts = [
        apply_random_edits(generate_text(seed % 12, 120), rng.randint(0, 7), rng)
        for seed in range(72)
    ]
    texts += [
        apply_random_edits(generate_text(50, 90), rng.choice([1, 2, 2, 5]), rng)
        for _ in range(70)
    ]
    texts += [
        f"{boilerplate} {generate_text(100 + n, rng.choice([4, 9, 12, 40]))}"
        for n in range(50)
    ]
    for _ in range(12):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [
        "Two words",
        "two  WORDS",
        "two other",
        "a b c d e " * 30,
        "a b c d e " * 33,
    ]
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        create_documents(spark, texts), block_bytes=block_bytes
    )
    assert dict(clusters_df.collect()) == brute_force_clusters(texts)


@pytest.mark.parametrize("typical", [20, 302], ids=["one of them", "another text"])
def test_shared_boilerplate_alone_does_not_create_candidate_groups(frame, typical):
    minhash = OrderMinHash()
    boilerplate = generate_text(99, 100)
    texts = [
        f"{boilerplate} {n} {generate_text(1000 + n, 14 + n % 20)}" for n in range(300)
    ]
    texts += [f"{texts[0]} more", f"{texts[19]} more", generate_text(98, 100)]
    nodes = np.arange(len(texts))
    block = ComparisonBlock(minhash, pa.array(texts), nodes)
    rows = zip(
        nodes, block.lengths, block.shingles_outside(nodes == typical).to_pylist()
    )
    members_df = frame("node long, length long, keys array<long>", *rows).selectExpr(
        "*", "node AS root", "1 AS weight", "0 AS typicality", f"{typical}L AS typical"
    )
    groups_df = group_by_shingle(
        members_df.withColumn("stray", members_df.node != typical), minhash
    )
    expected = [(0, 0), (0, 300), (19, 19), (19, 301)]
    assert to_multiset(groups_df, "group", "node") == to_multiset(expected)


def test_clusters_and_deduplicates_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark)
    long_copy_df = docs_df.filter("doc_id = 6").withColumn("doc_id", docs_df.doc_id - 9)
    docs_df = docs_df.union(
        long_copy_df.withColumn("text", long_copy_df.text.substr(2, 1_400_000))
    )
    expected_clusters = [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (4, 4),
        (None, None),
        (6, -3),
        (-3, -3),
    ]
    assert to_multiset(cluster_near_duplicates(docs_df)) == to_multiset(
        expected_clusters
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id") == to_multiset(
        [(1,), (4,), (None,), (-3,)]
    )
    assert cluster_near_duplicates(docs_df.limit(0)).count() == 0


def test_finds_connected_components_across_partitions(frame):
    rng = Random(0)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, n) for n in range(100, 130)),
        (7, 7),
        (-1, 900),
        (900, -1),
    ]
    roots_df = connected_components(frame("a long, b long", *edges), links_per_task=20)
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert to_multiset(roots_df) == to_multiset(
        (node, root) for node, root in expected.items() if node != root
    )
