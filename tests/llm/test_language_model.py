import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from martwright.llm import queries
from martwright.llm.attention import Model, Network
from martwright.llm.fluency import score_documents
from martwright.llm.language_model import LanguageModel, train_language_model
from martwright.llm.subwords import ID_TYPE, SubwordTokenizer
from martwright.session import create_local_dataframe
from tests.llm.corpus import (
    create_documents,
    create_edge_case_documents,
    generate_text,
    read_reference_sql,
)
from tests.support import to_multiset, data_folder, run_duckdb_sql

SMALL_NETWORK = Network(inputs=7, classes=5, width=3, window=6, stride=4)
PHRASES = [
    "the cat sat on the mat",
    "a dog ran in a park",
    "we like green tea",
    "it rains a lot",
]


@pytest.fixture(scope="module")
def subwords() -> SubwordTokenizer:
    return SubwordTokenizer.load()


def random_parameters() -> np.ndarray:
    return np.random.default_rng(0).normal(
        size=len(SMALL_NETWORK.initial(np.full(5, 0.2), 0))
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    parameters = random_parameters()
    inputs = rng.integers(7, size=(6, 3))
    targets = rng.integers(5, size=(4, 3))
    loss_weights = rng.random((4, 3))

    def loss(params: np.ndarray) -> float:
        return -np.sum(
            loss_weights
            * Model(SMALL_NETWORK, params).log_probabilities(inputs, targets)
        )

    steps = np.eye(len(parameters)) * 1e-6
    numerical_grad = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6 for step in steps
    ]
    assert Model(SMALL_NETWORK, parameters).gradient(
        inputs, targets, loss_weights
    ) == pytest.approx(numerical_grad, abs=1e-5)


def test_attention_is_causal():
    model = Model(SMALL_NETWORK, random_parameters())
    targets = np.zeros((4, 1), int)
    before = model.log_probabilities(np.array([[1, 2, 3, 4, 5, 6]]).T, targets)
    after = model.log_probabilities(np.array([[1, 2, 3, 4, 0, 6]]).T, targets)
    assert (before == after).ravel().tolist() == [True, True, False, False]


def test_overlapping_windows_score_each_token_once_with_normalized_probabilities():
    model = LanguageModel(
        SMALL_NETWORK,
        random_parameters(),
        np.arange(6),
        np.arange(6) % 5,
        np.zeros(6),
        5,
    )
    token_ids = np.random.default_rng(2).integers(5, size=11).tolist()
    for length in range(1, 11):
        candidates = [
            token_ids[:length],
            *(token_ids[:length] + [token] for token in range(5)),
        ]
        packed = pa.array([np.array(ids, ID_TYPE).tobytes() for ids in candidates])
        prefix_prob, *continuation_probs = 10 ** model.score_batch(packed)
        assert sum(continuation_probs) == pytest.approx(prefix_prob)


def test_subwords_decode_to_normalized_text(subwords):
    texts = ["Hello  wörld\n\tÉa 😀    hello", "", " ", "x" * 1000]
    id_to_token = {rank: token for token, rank in subwords.ranks.items()} | {
        subwords.end: b"$"
    }
    decoded = [
        b"".join(id_to_token[x] for x in np.frombuffer(ids, ID_TYPE)).decode()
        for ids in subwords.encode(pa.array(texts))
    ]
    assert decoded == [" hello wörld Éa 😀    hello$", "$", "$", f" {'x' * 1000}$"]


def test_distributed_training_learns_word_order(spark, subwords):
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice(PHRASES, 150)) for _ in range(600)]
    encoded_df = create_local_dataframe(
        spark, zip(subwords.encode(pa.array(texts[1:]))), "ids binary"
    )
    model = train_language_model(encoded_df.repartition(2), subwords)
    words = texts[0].split()
    encoded_pair = subwords.encode(
        pa.array([texts[0], " ".join(rng.permutation(words))])
    )
    ordered_perplexity, shuffled_perplexity = 10 ** (
        -model.score_batch(pa.array(encoded_pair)) / len(words)
    )
    assert ordered_perplexity < 2 and shuffled_perplexity > 20


def test_each_training_subword_has_distinct_input_embedding(spark, subwords):
    seen_ids = np.arange(0, subwords.end, 2, dtype=ID_TYPE)
    encoded_df = create_local_dataframe(
        spark, [(seen_ids.tobytes(),)], "ids binary"
    ).coalesce(1)
    model = train_language_model(encoded_df, subwords)
    embedding_rows = model.input_rows[[*seen_ids, 1, subwords.padding]]
    assert sorted(embedding_rows) == list(range(model.network.inputs))
    sequences = [
        np.array(ids, ID_TYPE).tobytes() for x in seen_ids[-2:] for ids in ([x], [x, 0])
    ]
    prefix_score_a, full_score_a, prefix_score_b, full_score_b = model.score_batch(
        pa.array(sequences)
    )
    assert full_score_a - prefix_score_a != pytest.approx(full_score_b - prefix_score_b)


def test_unigram_baseline_matches_reference_sql(spark):
    folder = data_folder("sf0.001")
    held_out_ids = [n for n in range(10_000) if zlib.crc32(str(n).encode()) % 7 == 2]
    sql = f"WITH held_out_ids AS (SELECT unnest({held_out_ids})) FROM ({read_reference_sql('unigram_scores')})"
    columns, expected_rows = run_duckdb_sql(sql, folder)
    scores_df = queries.language_model_scores(spark, folder)
    assert scores_df.dtypes == [*columns, ("score", "double")]
    for actual, expected in zip(
        sorted(scores_df.collect()), sorted(expected_rows), strict=True
    ):
        assert actual[:-1] == pytest.approx(expected) and actual.score < 0


def test_unigram_baseline_is_independent_of_max_common_words(spark, subwords):
    docs_df = create_documents(
        spark, [generate_text(seed, 50) for seed in range(20)]
    ).coalesce(2)

    def compute_baseline(max_common_words: int):
        scores_df = score_documents(
            docs_df, col("doc_id") < 5, subwords, max_common_words=max_common_words
        )
        return to_multiset(scores_df, "doc_id", "n_known", "round(base_score, 6)")

    assert compute_baseline(0) == compute_baseline(20) == compute_baseline(10_000)


def test_scores_edge_case_rows_with_and_without_training_data(spark, subwords):
    docs_df = create_edge_case_documents(spark).coalesce(2)
    scores_df = score_documents(docs_df, col("doc_id") == 2, subwords)
    token_counts = zip([1, 2, 3, 4, 4, None, 6], [1, 1, 1, 31, 31, 31, 250_002])
    assert to_multiset(
        scores_df, "doc_id", "n_tokens", "n_known", "held_out", "score < 0"
    ) == to_multiset(
        (doc_id, count, count, doc_id == 2, True) for doc_id, count in token_counts
    )
    untrained_row = score_documents(
        docs_df.filter("doc_id = 1"), lit(True), subwords
    ).first()
    assert (
        untrained_row.n_known,
        untrained_row.train_tokens,
        untrained_row.base_score,
    ) == (0, 0, 0)
    assert untrained_row.score == pytest.approx(
        -math.log10(subwords.size - 1), abs=1e-4
    )
    assert score_documents(docs_df.limit(0), lit(False), subwords).count() == 0
