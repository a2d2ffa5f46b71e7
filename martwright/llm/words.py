"""Vectorized tokenization of text batches that avoids creating a Python object per token."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.arrays import hash_spans, lengths_to_offsets, find_true_runs

SPACE_CODE_POINT = 32
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class TokenizedBatch:
    """Token spans for a batch of texts.

    Attributes:
        data: The concatenated texts as bytes or code points, each terminated by a newline.
        text_offsets: Text ``i`` is ``data[text_offsets[i]:text_offsets[i + 1]]``.
        starts, ends: The start and end offsets of each token in ``data``.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def offsets(self) -> np.ndarray:
        """Return token offsets: text ``i`` has the tokens ``offsets[i]:offsets[i + 1]``."""
        return np.searchsorted(self.starts, self.text_offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return hash_spans(self.data, self.starts, self.ends)


def tokenize_on_whitespace(texts: pa.Array) -> TokenizedBatch:
    """Split texts into tokens matching `WORD_PATTERN`, returned as spans of UTF-8 bytes."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    offsets = np.frombuffer(
        terminated.buffers()[1], np.int32, len(terminated) + 1
    ).astype(np.int64)
    data = np.frombuffer(terminated.buffers()[2] or b"", np.uint8, offsets[-1])
    return TokenizedBatch(
        data,
        offsets,
        *find_true_runs((data != SPACE_CODE_POINT) & ((data < 9) | (data > 13))),
    )


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the newline-terminated texts as one code point array, along with their offsets."""
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets(
        np.array([len(text) + 1 for text in texts], np.int64)
    )


def normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase letters, keep digits and combining marks, and replace the rest with spaces."""
    lookup_table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code in [*range(256), *np.unique(code_points[code_points > 255]).tolist()]:
        is_word_char = unicodedata.category(chr(code))[0] in "LMN"
        lookup_table[code] = (
            ord(chr(code).lower()[0]) if is_word_char else SPACE_CODE_POINT
        )
    return lookup_table.take(code_points)


def tokenize_alphanumeric(texts: list[str]) -> TokenizedBatch:
    """Split texts into lowercase alphanumeric tokens, returned as spans of code points."""
    code_points, offsets = to_code_points(texts)
    normalized = normalize_code_points(code_points)
    return TokenizedBatch(
        normalized, offsets, *find_true_runs(normalized != SPACE_CODE_POINT)
    )
