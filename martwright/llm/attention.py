"""A single-layer causal self-attention network in NumPy, with backpropagation.

Each sliding window contains ``window`` input tokens. Only the last ``stride`` positions predict
their next token, and windows advance by ``stride``. Each token is therefore predicted once, with
more than ``window - stride`` tokens of preceding context.

With a single head, the key projection can be absorbed into the query projection and the value
projection into the output layer, so embeddings serve as keys and values without loss of capacity.

All arrays use the last axis as the batch (window) dimension. The other axes are short, and NumPy
vectorizes efficiently only over a long axis.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Clipping logits to this limit prevents softmax overflow without an extra pass to find the maximum.
_LOGIT_LIMIT = 30.0


class Weights(NamedTuple):
    """Views into a flat parameter or gradient vector."""

    embedding: np.ndarray
    query: np.ndarray
    position_bias: np.ndarray
    output: np.ndarray


class _Activations(NamedTuple):
    embedded: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    total_odds: np.ndarray


@dataclass(frozen=True)
class Network:
    """Network dimensions, with vocabulary size ``inputs`` and ``classes`` output classes.

    Training sets ``inputs``: one id for padding, one per known subword, and one for unknown tokens.
    """

    inputs: int = 2
    classes: int = 32
    width: int = 8
    window: int = 16
    stride: int = 8

    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.width, self.inputs),
            (self.width, self.width),
            (self.stride, self.window),
            (self.classes, 2 * self.width + 1),
        ]

    def weights(self, vector: np.ndarray) -> Weights:
        """Split a flat vector into weight matrix views."""
        split_indices = np.cumsum([np.prod(shape) for shape in self._shapes()])[:-1]
        return Weights(
            *map(np.reshape, np.split(vector, split_indices), self._shapes())
        )

    def initial(self, class_priors: np.ndarray, seed: int) -> np.ndarray:
        """Initialize parameters to predict the class priors and attend to nearby tokens."""
        rng = np.random.default_rng(seed)
        vector = np.zeros(sum(np.prod(shape) for shape in self._shapes()), np.float32)
        weights = self.weights(vector)
        weights.embedding[:] = rng.normal(0, 0.3, weights.embedding.shape)
        weights.query[:] = rng.normal(0, 0.1, weights.query.shape)
        weights.position_bias[:] = -0.7 * np.abs(self.distances() - 1)
        weights.output[:, -1] = np.log(class_priors)
        return vector

    def distances(self) -> np.ndarray:
        """Return the relative position (query minus key) of each query-key pair in a window."""
        return np.arange(self.window - self.stride, self.window)[:, None] - np.arange(
            self.window
        )


class Model:
    """A network and its parameters.

    Methods take ``inputs`` of shape (window, batch) and ``targets`` of shape (stride, batch).
    Targets are the next-token classes at the query positions.
    """

    def __init__(self, network: Network, parameters: np.ndarray):
        self.network = network
        self.parameters = parameters.copy()
        self._weights = network.weights(self.parameters)
        self._gradient = np.zeros_like(parameters)
        self._slopes = network.weights(self._gradient)
        self._buffers: dict[str, np.ndarray] = {}

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target."""
        state = self._forward(inputs)
        return np.log(
            state.odds.take(_flat_target_indices(targets)) / state.total_odds
        ).reshape(targets.shape)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, loss_weights: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of ``-sum(loss_weights * log_probabilities)``.

        The returned array is overwritten by the next call.
        """
        weights = self._weights
        grads = self._slopes
        state = self._forward(inputs)
        width = self.network.width
        stride = self.network.stride

        d_logits = state.odds
        d_logits *= loss_weights.ravel() / state.total_odds
        d_logits.reshape(-1)[_flat_target_indices(targets)] -= loss_weights.ravel()
        grads.output[:] = d_logits @ state.hidden.T
        d_current, d_context = (weights.output[:, :-1].T @ d_logits).reshape(
            2, width, stride, -1
        )

        d_scores = self._product("d_scores", "dsb,dwb->swb", d_context, state.embedded)
        context = state.hidden[width:-1].reshape(d_context.shape)
        d_scores -= np.einsum("dsb,dsb->sb", d_context, context)[:, None]
        d_scores *= state.attention
        grads.position_bias[:] = d_scores.sum(axis=2)
        d_queries = self._product("d_queries", "swb,dwb->dsb", d_scores, state.embedded)
        grads.query[:] = d_queries.reshape(width, -1) @ state.hidden[:width].T
        d_current += np.tensordot(weights.query.T, d_queries, 1)

        d_embedded = self._product(
            "d_values", "swb,dsb->dwb", state.attention, d_context
        )
        d_embedded += self._product("d_keys", "swb,dsb->dwb", d_scores, state.queries)
        d_embedded[:, -stride:] += d_current
        for grad, values in zip(grads.embedding, d_embedded):
            grad[:] = np.bincount(inputs.ravel(), values.ravel(), len(grad))
        return self._gradient

    def _forward(self, inputs: np.ndarray) -> _Activations:
        weights = self._weights
        width = self.network.width
        stride = self.network.stride
        embedded = self._buffer("embedded", width, *inputs.shape)
        weights.embedding.take(inputs, axis=1, out=embedded, mode="clip")
        hidden = self._buffer("hidden", 2 * width + 1, stride, inputs.shape[1])
        hidden[:width], hidden[-1] = embedded[:, -stride:], 1
        queries = np.tensordot(weights.query, hidden[:width], 1)

        attention = self._product("attention", "dsb,dwb->swb", queries, embedded)
        attention += weights.position_bias[..., None]
        for num_unmasked, scores in enumerate(
            attention, start=self.network.window - stride + 1
        ):
            _clipped_exp_inplace(scores[:num_unmasked])
            scores[num_unmasked:] = 0
        attention *= 1 / attention.sum(axis=1, keepdims=True)
        np.einsum("swb,dwb->dsb", attention, embedded, out=hidden[width:-1])

        hidden = hidden.reshape(len(hidden), -1)
        exp_logits = self._buffer("odds", self.network.classes, hidden.shape[1])
        _clipped_exp_inplace(np.matmul(weights.output, hidden, out=exp_logits))
        return _Activations(
            embedded, queries, attention, hidden, exp_logits, exp_logits.sum(axis=0)
        )

    def _buffer(self, name: str, *shape: int) -> np.ndarray:
        """Return a buffer reused across batches, since first access to new memory is slow."""
        if name not in self._buffers or self._buffers[name].shape != shape:
            self._buffers[name] = np.empty(shape, self.parameters.dtype)
        return self._buffers[name]

    def _product(
        self, name: str, subscripts: str, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compute an ``einsum`` over width ``d``, stride ``s``, window ``w`` and batch ``b``."""
        network = self.network
        sizes = {
            "d": network.width,
            "s": network.stride,
            "w": network.window,
            "b": left.shape[-1],
        }
        return np.einsum(
            subscripts,
            left,
            right,
            out=self._buffer(name, *(sizes[x] for x in subscripts[-3:])),
        )


def _flat_target_indices(targets: np.ndarray) -> np.ndarray:
    return targets.ravel() * targets.size + np.arange(targets.size)


def _clipped_exp_inplace(logits: np.ndarray) -> None:
    np.exp(logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits)
