import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import batches
from martwright.llm.words import (
    WORD_PATTERN,
    tokenize_alphanumeric,
    tokenize_on_whitespace,
)


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0é😀 \t\n\x0b\x1c\xa0", max_size=40), max_size=5))
def test_whitespace_tokens_match_regex_and_hash_consistently(texts):
    words = tokenize_on_whitespace(pa.array(["skipped", *texts], pa.string()).slice(1))
    tokens = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    offsets = words.offsets()
    tokens_by_text = [tokens[start:end] for start, end in zip(offsets, offsets[1:])]
    assert tokens_by_text == [re.findall(WORD_PATTERN, text) for text in texts]
    assert (
        len(set(zip(tokens, words.hashes())))
        == len(set(tokens))
        == len(set(words.hashes()))
    )


def test_alphanumeric_tokenizer_ignores_unicode_case_and_punctuation():
    words = tokenize_alphanumeric(["Straße—ÉTÉ, “ЖУК” 42!", "straße été жук 42"])
    first, second = np.split(words.hashes(), words.offsets()[1:-1])
    assert first.tolist() == second.tolist() and len(first) == 4


def test_iter_chunks_bounds_size_without_splitting_values():
    values = ["a" * size for size in (4, 4, 4, 50, 0, 1)]
    chunks = [chunk.to_pylist() for chunk in batches.iter_chunks(pa.array(values), 10)]
    assert chunks == [values[:3], values[3:4], values[4:]]


def test_tree_sum_aggregates_vectors_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(batches, "_FAN_IN", 2)

    def count_and_sum(record_batches):
        values = [value for batch in record_batches for value in batch[0].to_pylist()]
        return np.array([len(values), sum(values)])

    assert batches.tree_sum_partitions(
        spark.range(0, 100, 1, 7), count_and_sum, 2
    ).tolist() == [100, 4950]
