"""Text statistics that measure how closely a document resembles prose."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from martwright.llm.arrays import hash_spans, hash_windows, mix64, segment_ids
from martwright.llm.batches import to_struct_array
from martwright.llm.words import TokenizedBatch, tokenize_on_whitespace

REPEAT_WINDOW = 8

# Byte values included in each count. 0x80 to 0xBF are UTF-8 continuation bytes and don't count.
_BYTE_CLASSES = {
    "word_chars": set(range(256)) - set(b" \t\n\v\f\r") - set(range(0x80, 0xC0)),
    "n_symbols": set(b"#*$%&|<>"),
    "n_capitals": set(string.ascii_uppercase.encode()),
    "n_digits": set(string.digits.encode()),
    "n_punctuation": set(string.punctuation.encode()),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in x for x in _BYTE_CLASSES.values()] for byte in range(256)], np.int64
)

COUNT_NAMES = (
    "n_words",
    *_BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echoes",
)


def text_counts(texts: pa.Array) -> pa.StructArray:
    """Compute the counts in `COUNT_NAMES` for each text.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words in any 8-gram that occurs more than once in the text, and
    ``n_echoes`` counts words equal to the previous word. All comparisons use 64-bit hashes.
    """
    words = tokenize_on_whitespace(texts)
    bin_ids = segment_ids(words.text_offsets) * 256 + words.data
    byte_counts = np.bincount(bin_ids, minlength=len(texts) * 256).reshape(-1, 256)
    n_lines, n_dup_lines = _line_counts(words)
    hashes = words.hashes()
    row_ids = segment_ids(words.offsets())
    repeats_previous = (hashes[1:] == hashes[:-1]) & (row_ids[1:] == row_ids[:-1])
    return to_struct_array(
        n_words=np.diff(words.offsets()),
        **dict(zip(_BYTE_CLASSES, (byte_counts @ _BYTE_CLASS_MATRIX).T)),
        n_lines=n_lines,
        n_dup_lines=n_dup_lines,
        n_repeat_words=np.bincount(
            row_ids[_repeated_word_mask(hashes, row_ids)], minlength=len(texts)
        ),
        n_echoes=np.bincount(row_ids[1:][repeats_previous], minlength=len(texts)),
    )


def _line_counts(words: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    has_words = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_words], ends[has_words]
    offsets = np.searchsorted(starts, words.text_offsets)
    line_hashes = hash_spans(words.data, starts, ends) + mix64(
        segment_ids(offsets).view(np.uint64)
    )
    first_indices = np.sort(np.unique(line_hashes, return_index=True)[1])
    return np.diff(offsets), np.diff(offsets - np.searchsorted(first_indices, offsets))


def _repeated_word_mask(hashes: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text."""
    window_hashes = hash_windows(hashes, REPEAT_WINDOW)
    starts = np.flatnonzero(
        row_ids[: len(window_hashes)] == row_ids[REPEAT_WINDOW - 1 :]
    )
    window_hashes = window_hashes[starts] + mix64(row_ids[starts].view(np.uint64))
    order = np.argsort(window_hashes)
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeated_starts = starts[order[np.append(duplicate_indices, duplicate_indices + 1)]]
    covered = np.zeros(len(row_ids), bool)
    for shift in range(REPEAT_WINDOW):
        covered[repeated_starts + shift] = True
    return covered
