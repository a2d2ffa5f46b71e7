"""Train a causal self-attention language model on a corpus and score texts with it.

The network predicts the class of the next subword, and the subword's probability within its class
comes from corpus counts. This class-factored softmax is a normalized distribution over all ids that
needs only a few dozen logits. Each epoch reads every token once: in each phase, all tasks start
from the same parameters and run gradient descent on their own partition, and the resulting
parameters are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from martwright.llm.arrays import lengths_to_offsets, concat_ranges
from martwright.llm.attention import Model, Network
from martwright.llm.batches import iter_chunks, column, chunked_udf, tree_sum_partitions
from martwright.llm.optimizer import Adam
from martwright.llm.subwords import ID_TYPE, SubwordTokenizer

# One rate per phase. Phases double in size because task parameters diverge fastest early on.
LEARNING_RATES = (0.03, 0.02, 0.01, 0.004)

_WINDOWS_PER_STEP = 512
_ENCODING_CHUNK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with each subword id's input row, class and in-class log probability."""

    network: Network
    parameters: np.ndarray
    input_rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    padding: int

    def score(self, ids: Column) -> Column:
        """Return each text's log10 probability, including its end token, from its `subword_ids`."""
        return chunked_udf(self.score_batch, "double")(ids)

    def score_batch(self, texts: pa.Array) -> np.ndarray:
        """Compute `score` for an Arrow array of packed ids."""
        model = Model(self.network, self.parameters)
        windows, offsets = self._windows(texts)
        window_scores = []
        for batch in _steps(windows):
            inputs, targets = self._split(batch)
            log_probs = model.log_probabilities(inputs, self.classes.take(targets))
            log_probs = (log_probs + self.log_shares.take(targets)) * (
                targets != self.padding
            )
            window_scores.append(log_probs.sum(axis=0))
        return np.add.reduceat(np.concatenate(window_scores), offsets[:-1]) / np.log(10)

    def descend(
        self, batches: Iterator[pa.RecordBatch], learning_rate: float
    ) -> np.ndarray:
        """Train on a partition and return its window count, then the parameters weighted by it."""
        model = Model(self.network, self.parameters)
        optimizer = Adam(model.parameters)
        rng = np.random.default_rng(0)
        n_windows = 0
        for texts in (
            chunk for batch in batches for chunk in iter_chunks(batch[0], 8 * 2**20)
        ):
            windows, _ = self._windows(texts)
            n_windows += len(windows)
            for batch_indices in _steps(rng.permutation(len(windows))):
                inputs, targets = self._split(windows.take(batch_indices, axis=0))
                weights = (targets != self.padding) / np.float32(targets.size)
                optimizer.step(
                    model.gradient(inputs, self.classes.take(targets), weights),
                    learning_rate,
                )
        return np.append(1.0, model.parameters) * n_windows

    def _windows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sliding windows, each with its next token, and each text's window offset."""
        window = self.network.window
        stride = self.network.stride
        packed = texts.to_pylist()
        lengths = np.array([len(ids) // ID_TYPE.itemsize for ids in packed])
        n_windows = -(-lengths // stride)
        starts = lengths_to_offsets(n_windows * stride + window - stride + 1)
        stream = np.full(starts[-1], self.padding, ID_TYPE)
        for start, length, ids in zip(starts + window - stride + 1, lengths, packed):
            stream[start : start + length] = np.frombuffer(ids, ID_TYPE)
        window_starts = np.repeat(starts[:-1], n_windows) + stride * concat_ranges(
            0, n_windows
        )
        return sliding_window_view(stream, window + 1)[
            window_starts
        ], lengths_to_offsets(n_windows)

    def _split(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids = windows.T.astype(np.intp, order="C")
        return self.input_rows.take(ids[:-1]), ids[-self.network.stride :]


def _steps(windows: np.ndarray) -> list[np.ndarray]:
    return np.split(windows, range(_WINDOWS_PER_STEP, len(windows), _WINDOWS_PER_STEP))


def subword_ids(text: Column, tokenizer: SubwordTokenizer) -> Column:
    """Encode non-null text as packed subword ids. Empty text yields only the end token."""
    return chunked_udf(tokenizer.encode, "binary", _ENCODING_CHUNK_BYTES)(text)


def train_language_model(
    texts: DataFrame,
    tokenizer: SubwordTokenizer,
    ids_column: str = "ids",
    network: Network = Network(),
    epochs: int = 1,
    seed: int = 0,
) -> LanguageModel:
    """Train on every token in a column of `subword_ids`, which should be materialized first.

    Duplicate rows each count. With empty input, the model assigns all ids equal probability.
    """
    texts = texts.select(column(ids_column).alias("ids"))
    model = _init_model(_id_counts(texts, tokenizer.size), tokenizer, network, seed)
    for epoch in range(epochs):
        bucket = pmod(
            xxhash64("ids", lit(seed + epoch)), lit(2 ** len(LEARNING_RATES) - 1)
        )
        for phase, learning_rate in enumerate(LEARNING_RATES):
            phase_texts = texts.filter(
                (bucket + 1).between(2**phase, 2 ** (phase + 1) - 1)
            )
            model = _train_epoch(model, phase_texts, learning_rate)
    return model


def _train_epoch(
    model: LanguageModel, texts: DataFrame, learning_rate: float
) -> LanguageModel:
    sums = tree_sum_partitions(
        texts, lambda x: model.descend(x, learning_rate), len(model.parameters) + 1
    )
    return (
        replace(model, parameters=np.float32(sums[1:] / sums[0])) if sums[0] else model
    )


def _id_counts(texts: DataFrame, vocab_size: int) -> np.ndarray:
    def count_ids(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(vocab_size)
        for chunk in (chunk for batch in batches for chunk in iter_chunks(batch[0])):
            counts += np.bincount(
                np.frombuffer(b"".join(chunk.to_pylist()), ID_TYPE), None, vocab_size
            )
        return counts

    return tree_sum_partitions(texts, count_ids, vocab_size)


def _init_model(
    counts: np.ndarray, tokenizer: SubwordTokenizer, network: Network, seed: int
) -> LanguageModel:
    """Initialize a model from subword counts.

    Padding and each observed id get their own input row; unseen ids share the last one. Classes
    are equal-weight bins of the ids, sorted by whether they start a word and then by frequency.
    """
    weights = np.append(counts[: tokenizer.padding] + 0.01, 0.0)
    by_frequency = np.argsort(-weights[: tokenizer.padding], kind="stable")
    n_inputs = int(np.count_nonzero(counts[: tokenizer.padding])) + 2
    input_rows = np.zeros(tokenizer.size, np.intp)
    input_rows[by_frequency] = np.minimum(
        np.arange(len(by_frequency)) + 1, n_inputs - 1
    )

    order = by_frequency[np.argsort(tokenizer.opens_word[by_frequency], kind="stable")]
    prefix_mass = (np.cumsum(weights[order]) - weights[order]) / weights.sum()
    classes = np.zeros(tokenizer.size, np.intp)
    classes[order] = np.unique(
        (prefix_mass * network.classes).astype(int), return_inverse=True
    )[1]
    class_weights = np.bincount(classes, weights)
    in_class_log_probs = np.append(
        np.log(weights[:-1] / class_weights[classes[:-1]]), 0.0
    )

    network = replace(network, inputs=n_inputs, classes=len(class_weights))
    parameters = network.initial(class_weights / weights.sum(), seed)
    return LanguageModel(
        network, parameters, input_rows, classes, in_class_log_probs, tokenizer.padding
    )
