"""Order MinHash sketches (Marçais et al.) and banded alignment of word shingles.

The similarity of two texts is the fraction of matching positions when their shingle sequences are
aligned: ``common / (length + other_length - common)``, where ``common`` is the length of the
longest common subsequence. When shared shingles appear in the same order, this equals their Jaccard
similarity. As with any edit similarity, reordering passages lowers it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.arrays import (
    GOLDEN_GAMMA,
    hash_windows,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from martwright.llm.batches import iter_chunks
from martwright.llm.words import tokenize_on_whitespace

_RANK_BATCH_SIZE = 2**17


@dataclass(frozen=True)
class OrderMinHash:
    """Parameters and methods for sketching and comparing texts.

    Attributes:
        shingle_words: Number of lowercased words per shingle. A shorter text is a single shingle.
        similarity: Minimum similarity for two texts to be near duplicates.
        sketches: Number of sketches per text.
        picks: Number of shingles per sketch.
        miss_rate: Allowed false negative rate of candidate selection for pairs at ``similarity``.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    sketches: int = 48
    picks: int = 2
    miss_rate: float = 0.001
    seed: int = 0

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of matching sketches for two texts to be a candidate pair."""
        n = self.sketches
        p_match = self.similarity**self.picks
        pmf = (
            math.comb(n, k) * p_match**k * (1 - p_match) ** (n - k) for k in range(n)
        )
        return max(sum(p_miss <= self.miss_rate for p_miss in accumulate(pmf)), 1)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng(self.seed).integers(
                0, 2**32, self.sketches, np.uint32
            )
            | 1
        )

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the shingle hashes of each text, in order."""
        sequences = []
        for chunk in iter_chunks(texts):
            words = tokenize_on_whitespace(pc.utf8_lower(chunk))
            hashes = words.hashes()
            windows = hash_windows(hashes, self.shingle_words)
            for start, end in pairwise(words.offsets().tolist()):
                if end - start >= self.shingle_words:
                    sequences.append(windows[start : end - self.shingle_words + 1])
                else:
                    text_hashes = np.append(hashes[start:end], GOLDEN_GAMMA)
                    sequences.append(hash_windows(text_hashes, len(text_hashes)))
        return sequences

    def sketch(self, occurrence_hashes: np.ndarray) -> np.ndarray:
        """For each permutation, hash the lowest-ranked `hash_shingle_occurrences` values in text order."""
        values = occurrence_hashes.astype(np.uint32)
        num_picks = min(self.picks, len(occurrence_hashes))
        positions = np.empty((num_picks, self.sketches), np.int64)
        batch_size = max(_RANK_BATCH_SIZE // len(values), 1)
        for start in range(0, self.sketches, batch_size):
            ranks = self._multipliers[start : start + batch_size, None] * values
            for min_positions in positions[:, start : start + batch_size]:
                min_positions[:] = ranks.argmin(axis=1)
                ranks[np.arange(len(ranks)), min_positions] = 2**32 - 1
        keys = self._multipliers.astype(np.uint64)
        for shingles in occurrence_hashes[np.sort(positions, axis=0)]:
            keys = keys * GOLDEN_GAMMA + shingles
        return keys.view(np.int64)

    def least_common(self, length: int, other_length: int | np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles that similar sequences of these lengths share."""
        fraction = self.similarity / (1 + self.similarity)
        return np.ceil((length + other_length) * fraction - 1e-9).astype(np.int64)

    def similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sequences meet the similarity threshold."""
        max_distance = (
            len(left) + len(right) - 2 * int(self.least_common(len(left), len(right)))
        )
        return is_within_indel_distance(left, right, max_distance)


def hash_shingle_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence number, so repeats within a text get distinct hashes."""
    order = np.argsort(shingles, kind="stable")
    ordered = shingles[order]
    positions = np.arange(len(shingles))
    run_starts = np.maximum.accumulate(
        positions * np.append(True, ordered[1:] != ordered[:-1])
    )
    occurrences = np.empty(len(shingles), np.uint64)
    occurrences[order] = positions - run_starts
    return mix64(shingles + occurrences * GOLDEN_GAMMA)


def is_within_indel_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> bool:
    """Return whether two sequences differ by at most ``max_distance`` insertions and deletions.

    The band widens by one diagonal per edit, and only the furthest point reached on each diagonal
    is stored (Ukkonen, Myers). Memory is linear in the band width, and near duplicates exit early.
    """
    length_diff = len(left) - len(right)
    left_pos = np.zeros(1, np.int64)
    for edits in range(max_distance + 1):
        right_pos = left_pos - np.arange(-edits, edits + 1, 2)
        equal = left.take(left_pos, mode="clip") == right.take(right_pos, mode="clip")
        for diagonal in equal.nonzero()[0].tolist():
            left_pos[diagonal] += _common_prefix_length(
                left[left_pos[diagonal] :], right[right_pos[diagonal] :]
            )
        if (
            edits >= abs(length_diff)
            and (length_diff + edits) % 2 == 0
            and left_pos[(length_diff + edits) // 2] >= len(left)
        ):
            return True
        left_pos = np.concatenate(
            [
                left_pos[:1],
                np.maximum(left_pos[:-1] + 1, left_pos[1:]),
                left_pos[-1:] + 1,
            ]
        )
    return False


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    start, limit = 0, min(len(left), len(right))
    while start < limit:
        end = min(2 * start + 256, limit)
        mismatches = left[start:end] != right[start:end]
        if mismatches[first_mismatch := int(mismatches.argmax())]:
            return start + first_mismatch
        start = end
    return limit


class ComparisonBlock:
    """Texts compared in a single task. ``classes`` holds each text's current cluster id."""

    def __init__(self, minhash: OrderMinHash, texts: pa.Array, classes: np.ndarray):
        self.classes = classes.copy()
        self._scheme = minhash
        self._shingles = minhash.shingles(texts)
        occurrence_hashes = [
            hash_shingle_occurrences(shingles) for shingles in self._shingles
        ]
        self._sketches = np.array(
            [minhash.sketch(hashes) for hashes in occurrence_hashes]
        )
        self.lengths = np.array([len(hashes) for hashes in occurrence_hashes])
        self._offsets = lengths_to_offsets(self.lengths)
        self._labelled = np.concatenate(occurrence_hashes).view(np.int64)
        encoded = pc.dictionary_encode(pa.array(self._labelled))
        self._codes = encoded.indices.to_numpy()
        self._held = np.zeros(len(encoded.dictionary), bool)

    def link(self, text_idx: int, candidates: np.ndarray) -> None:
        """Merge the cluster of ``text_idx`` with that of each near duplicate in ``candidates``.

        Candidates with the most matching sketches go first. Those already in the cluster are skipped.
        """
        candidates = candidates[self.classes[candidates] != self.classes[text_idx]]
        match_counts = np.count_nonzero(
            self._sketches[candidates] == self._sketches[text_idx], axis=1
        )
        num_candidates = np.count_nonzero(match_counts >= self._scheme.least_agreement)
        candidates = candidates[np.argsort(-match_counts)[:num_candidates]]
        batch_size = 2
        while len(candidates):
            for other_idx in self._with_enough_overlap(
                text_idx, candidates[:batch_size]
            ):
                clusters_differ = self.classes[other_idx] != self.classes[text_idx]
                if clusters_differ and self._scheme.similar(
                    self._shingles[text_idx], self._shingles[other_idx]
                ):
                    target_id, source_id = sorted(self.classes[[text_idx, other_idx]])
                    self.classes[self.classes == source_id] = target_id
            candidates = candidates[batch_size:]
            batch_size = batch_size * 8
            candidates = candidates[self.classes[candidates] != self.classes[text_idx]]

    def shingles_outside(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's `hash_shingle_occurrences` values absent from all texts ``mask`` selects."""
        excluded = np.zeros_like(self._held)
        excluded[self._codes[np.repeat(mask, self.lengths)]] = True
        positions = np.flatnonzero(~excluded[self._codes])
        offsets = np.searchsorted(positions, self._offsets)
        return pa.ListArray.from_arrays(offsets, self._labelled[positions])

    def _with_enough_overlap(self, text_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Filter candidates by unordered shingle overlap, an upper bound on alignment matches."""
        text_codes = self._codes[self._offsets[text_idx] : self._offsets[text_idx + 1]]
        lengths = self.lengths
        self._held[text_codes] = True
        shared = self._held[
            self._codes[concat_ranges(self._offsets[candidates], lengths[candidates])]
        ]
        self._held[text_codes] = False
        overlap = np.add.reduceat(
            shared, lengths_to_offsets(lengths[candidates])[:-1], dtype=np.int64
        )
        return candidates[
            overlap >= self._scheme.least_common(lengths[text_idx], lengths[candidates])
        ]
