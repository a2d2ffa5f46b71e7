"""Score documents with a self-attention language model and a word unigram baseline.

The baseline vocabulary grows with the corpus, so it is kept as a DataFrame. A bounded number of the
most frequent words are looked up in memory within each task. The rest are joined, and by
construction none of them is a hot key. Words are compared by their 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from martwright.llm.attention import Network
from martwright.llm.batches import (
    iter_chunks,
    column,
    chunked_udf,
    to_struct_array,
    as_utf8_text,
)
from martwright.llm.language_model import subword_ids, train_language_model
from martwright.llm.subwords import SubwordTokenizer
from martwright.llm.words import tokenize_on_whitespace
from martwright.operators.joins import lookup_join
from martwright.session import materialize

MAX_COMMON_WORDS = 500_000

_END_TOKEN = 0
_COUNT_CHUNK_BYTES = 32 * 2**20
_TOKEN_STATS_SCHEMA = (
    "struct<n_tokens: long, n_common: long, common_logs: double, rare: array<long>>"
)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    tokenizer: SubwordTokenizer,
    id_column: str = "doc_id",
    text_column: str = "text",
    network: Network = Network(),
    epochs: int = 1,
    max_common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Train on the rows that aren't ``held_out``, then score all rows.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens`` (ASCII-lowercased words
    plus one end token), ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability under a unigram model with add-one smoothing) and ``score`` (log10
    probability under the attention model).

    Null or empty text yields only the end token, and text is never truncated. A null ``held_out``
    is treated as false. Rows with null or duplicate ids are trained on and scored independently.
    With no training data, ``base_score`` is 0 and all subwords are equally likely. Other columns
    are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        column(id_column).alias("doc_id"),
        coalesce(held_out, lit(False)).alias("held_out"),
        as_utf8_text(text_column).alias("text"),
    )
    counts = materialize(_token_counts(texts.where("NOT held_out")), "word-counts")
    total_tokens, vocab_size, min_common_count = _vocabulary_stats(
        counts, max_common_words
    )
    is_common = col("count") >= min_common_count
    encoded = texts.select(
        "doc_id",
        "held_out",
        _token_stats(col("text"), counts.where(is_common).toArrow()).alias("tally"),
        subword_ids(col("text"), tokenizer).alias("ids"),
    )
    encoded = encoded.select("*", "tally.*", monotonically_increasing_id().alias("row"))
    encoded = materialize(encoded.drop("tally"), "encoded-texts")

    train_df = encoded.where("NOT held_out")
    model = train_language_model(train_df, tokenizer, network=network, epochs=epochs)
    scored = encoded.withColumn("score", model.score(col("ids"))).drop("ids", "rare")

    rare_df = encoded.select("row", explode("rare").alias("token"))
    rare_df = lookup_join(rare_df, counts.where(~is_common), ["token"]).groupBy("row")
    rare_df = rare_df.agg(
        count("*").alias("n_rare"), F.sum(expr("log10(count + 1)")).alias("logs")
    )
    log_count_sum = col("common_logs") + zeroifnull("logs")
    return scored.join(rare_df, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_common") + zeroifnull("n_rare")).alias("n_known"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        (
            log_count_sum - col("n_tokens") * log10(lit(total_tokens + vocab_size + 1))
        ).alias("base_score"),
        "score",
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and each text's offset into it."""
    words = tokenize_on_whitespace(pc.ascii_lower(texts))
    offsets = words.offsets()
    tokens = np.insert(words.hashes().view(np.int64), offsets[1:], _END_TOKEN)
    return tokens, offsets + np.arange(len(offsets))


def _token_counts(texts: DataFrame) -> DataFrame:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_chunks(batch[0], _COUNT_CHUNK_BYTES)
        ):
            tokens = pa.chunked_array(
                [_hash_tokens(subchunk)[0] for subchunk in iter_chunks(chunk)]
            )
            yield pa.record_batch(
                pc.value_counts(tokens).flatten(), names=["token", "count"]
            )

    partial_counts = texts.select("text").mapInArrow(
        count_tokens, "token long, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _vocabulary_stats(counts: DataFrame, max_common: int) -> tuple[int, int, int]:
    """Return the total token count, the vocabulary size, and a frequency threshold that at most
    ``max_common`` distinct tokens meet."""
    buckets = counts.groupBy(length(F.bin("count")).alias("bits"))
    total_tokens = vocab_size = min_common_count = 0
    for bits, n_tokens, n_distinct in sorted(
        buckets.agg(F.sum("count"), count("*")).collect()
    )[::-1]:
        total_tokens = total_tokens + n_tokens
        vocab_size = vocab_size + n_distinct
        if vocab_size > max_common and not min_common_count:
            min_common_count = 2**bits
    return total_tokens, vocab_size, min_common_count


def _token_stats(text: Column, common_counts: pa.Table) -> Column:
    """Aggregate each text's tokens found in ``common_counts`` and list the remaining rare ones."""
    token_index = pd.Index(common_counts["token"].to_numpy())
    log_counts = np.append(np.log10(common_counts["count"].to_numpy() + 1), 0.0)

    def compute_stats(texts: pa.Array) -> pa.Array:
        tokens, offsets = _hash_tokens(texts)
        vocab_indices = token_index.get_indexer(tokens)
        rare_positions = np.flatnonzero(vocab_indices < 0)
        rare_offsets = np.searchsorted(rare_positions, offsets)
        return to_struct_array(
            n_tokens=np.diff(offsets),
            n_common=np.diff(offsets - rare_offsets),
            common_logs=np.add.reduceat(log_counts[vocab_indices], offsets[:-1]),
            rare=pa.ListArray.from_arrays(rare_offsets, tokens[rare_positions]),
        )

    return chunked_udf(compute_stats, _TOKEN_STATS_SCHEMA)(text)
