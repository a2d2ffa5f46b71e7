"""Search texts for passages within a small word edit distance, using the CGK embedding and LSH.

The embedding is due to Chakraborty, Goldenberg and Koucký. A random walk emits the current word,
then advances or stays based on a random bit that depends on the step and the word. After an edit,
the walks over two passages diverge until they resynchronize, and agree from then on. Passages with
a small edit distance therefore have embeddings with a small Hamming distance.

Each LSH repetition samples a few steps of one walk and hashes their words into a bucket key. Items
are grouped by length, and every window of a group's size is looked up using that group's
repetitions. Collisions are then verified with the exact edit distance.

The walks rarely resynchronize after consecutive deletions or insertions. Every position that shares
enough bigrams with an item is therefore verified too, so no passage within the limit is missed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from martwright.llm.arrays import (
    GOLDEN_GAMMA,
    hash_windows,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from martwright.llm.words import tokenize_alphanumeric

SAMPLED_STEPS = 4
MAX_REPETITIONS = 2048

_STEPS_PER_WORD = 1.6
_SIZE_GROWTH = 1.25
_TRIALS = 1000
_WALK_BATCH_SIZE = 2**15
_NGRAM_BATCH_SIZE = 2**16
_PADDING_TOKEN = 1


class Match(NamedTuple):
    """The passage of a text closest to an item. ``start`` and ``end`` are code point offsets."""

    item: int
    item_words: int
    edit_distance: int
    start: int
    end: int


@dataclass(frozen=True)
class Embedding:
    """Hash multipliers and sampling mask for one window size, indexed by step and repetition."""

    coins: np.ndarray
    sampled: np.ndarray

    @classmethod
    def draw(cls, size: int, repetitions: int, rng: np.random.Generator) -> Embedding:
        """Generate random repetitions, each sampling one step per equal-length segment of its walk."""
        segment_length = math.ceil(size * _STEPS_PER_WORD / SAMPLED_STEPS)
        shape = (segment_length * SAMPLED_STEPS, repetitions)
        sample_offsets = rng.integers(
            segment_length, size=(SAMPLED_STEPS, 1, repetitions)
        )
        sampled = (sample_offsets == np.arange(segment_length)[:, None]).reshape(shape)
        return cls(rng.integers(2**64, size=shape, dtype=np.uint64) | 1, sampled)

    @property
    def repetitions(self) -> int:
        """The number of keys per window."""
        return self.coins.shape[1]

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute bucket keys for windows of word hashes, indexed by repetition and window."""
        num_windows, size = windows.shape
        padded = np.full((num_windows, len(self.coins)), _PADDING_TOKEN, np.uint64)
        padded[:, :size] = windows
        positions = np.tile(
            np.arange(num_windows) * padded.shape[1], (self.repetitions, 1)
        )
        keys = np.repeat(self.coins[0][:, None], num_windows, axis=1)
        for multipliers, sampled in zip(self.coins, self.sampled):
            words = padded.take(positions)
            keys[sampled] = keys[sampled] * GOLDEN_GAMMA + words[sampled]
            positions += ((words * multipliers[:, None]) >> 63).view(np.int64)
        return keys


def calibrate(
    size: int, length: int, num_edits: int, recall: float, seed: int
) -> Embedding:
    """Build an embedding with the fewest repetitions that reach ``recall`` on items of ``length``
    words with ``num_edits`` random edits. Search recall is higher, as nearby windows may collide too.
    """
    rng = np.random.default_rng([seed, size])
    items = rng.integers(2**64, size=(_TRIALS, length + num_edits), dtype=np.uint64)
    edited = np.array(
        [_apply_random_edits(item, length, num_edits, rng)[:size] for item in items],
        np.uint64,
    )
    pool = Embedding.draw(size, MAX_REPETITIONS, rng)
    for count in range(8, MAX_REPETITIONS + 1, 8):
        batch = Embedding(
            pool.coins[:, count - 8 : count], pool.sampled[:, count - 8 : count]
        )
        missed = (batch.keys(items[:, :size]) != batch.keys(edited)).all(axis=0)
        items, edited = items[missed], edited[missed]
        if len(items) <= (1 - recall) * _TRIALS:
            return Embedding(
                pool.coins[:, :count].copy(), pool.sampled[:, :count].copy()
            )
    raise ValueError(f"{MAX_REPETITIONS} repetitions don't reach a recall of {recall}")


def _apply_random_edits(
    item: np.ndarray, length: int, num_edits: int, rng: np.random.Generator
) -> list[int]:
    words = item.tolist()
    for position in sorted(
        rng.choice(length, num_edits, replace=False).tolist(), reverse=True
    ):
        new_word = int(rng.integers(2**63))
        words[position : position + 1] = ([new_word], [new_word, words[position]], [])[
            new_word % 3
        ]
    return words


def find_nearest_passage(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Return ``(edit_distance, start, end)`` for the slice of ``words`` closest to ``item``.

    Each dynamic programming cell packs its cost and passage start as ``cost * cost_scale + start``.
    """
    cost_scale = len(words) + 1
    row = np.arange(cost_scale)
    insertion_costs = row * cost_scale
    for substitution_costs in (item[:, None] != words) * cost_scale:
        diagonal = row[:-1] + substitution_costs
        row = row + cost_scale
        np.minimum(row[1:], diagonal, out=row[1:])
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
    end = int(row.argmin())
    return *divmod(int(row[end]), cost_scale), end


class _HashFilter:
    """A single-hash Bloom filter with a false positive rate of at most 1/32."""

    def __init__(self, hashes: np.ndarray):
        self._table = np.zeros(2 ** (32 * len(hashes)).bit_length(), bool)
        self._table[hashes & (len(self._table) - 1)] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False means it is definitely absent."""
        return self._table.take(hashes & (len(self._table) - 1))


class _SizeGroup:
    """LSH buckets for the items that share a window size."""

    def __init__(
        self,
        items: dict[int, np.ndarray],
        size: int,
        max_edits: int,
        embedding: Embedding,
    ):
        self.size, self.embedding = size, embedding
        keys = embedding.keys(
            np.array([item[:size] for item in items.values()])
        ).ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.items = np.array(list(items), np.int32)[order % len(items)]

        bigrams = np.concatenate([hash_windows(item, 2) for item in items.values()])
        self.known_pairs = _HashFilter(bigrams.view(np.int64))
        self.least_pairs = size - 1 - 2 * max_edits

    def collisions(
        self, words: np.ndarray, bigrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window start and item index of each bucket collision.

        An edit changes at most two bigrams, so a window that shares too few bigrams with the items
        cannot start a match and is pruned before embedding.
        """
        hit_counts = lengths_to_offsets(self.known_pairs.may_hold(bigrams))
        hit_counts = (
            hit_counts[self.size - 1 :] - hit_counts[: len(hit_counts) - self.size + 1]
        )
        starts = np.flatnonzero(hit_counts >= self.least_pairs)
        windows = sliding_window_view(words, self.size)
        candidates = [np.zeros(0, np.int64)]
        batch_size = _WALK_BATCH_SIZE // self.embedding.repetitions
        for batch_start in range(0, len(starts), batch_size):
            batch = starts[batch_start : batch_start + batch_size]
            keys = self.embedding.keys(windows[batch]).ravel()
            low = np.searchsorted(self.keys, keys)
            hits = np.flatnonzero(self.keys.take(low, mode="clip") == keys)
            counts = np.searchsorted(self.keys, keys[hits], "right") - low[hits]
            items = self.items[concat_ranges(low[hits], counts)]
            candidates.append(
                np.unique(np.repeat(batch[hits % len(batch)], counts) << 32 | items)
            )
        return np.divmod(np.concatenate(candidates), 2**32)


class _Anchors:
    """An index of anchor n-grams of ``width`` words. Every match contains one of its item's anchors.

    An edit changes at most one of an item's disjoint n-grams, so ``max_edits + 1`` anchors suffice.
    The least frequent n-grams are chosen, to avoid boilerplate shared by many items.
    """

    def __init__(self, items: dict[int, np.ndarray], width: int, max_edits: np.ndarray):
        self.width = width
        self.edits = max_edits
        self.items = np.array(list(items))
        ngrams = np.concatenate([hash_windows(x, width) for x in items.values()]).view(
            np.int64
        )
        counts = np.array([len(item) - width + 1 for item in items.values()])
        item_idx = segment_ids(lengths_to_offsets(counts))
        positions = concat_ranges(0, counts)
        self.reach = counts + 2 * max_edits
        self.least_grams = counts - width * max_edits
        self.known_grams = _HashFilter(ngrams + item_idx)

        _, ngram_ids, frequencies = np.unique(
            ngrams, return_inverse=True, return_counts=True
        )
        disjoint = np.flatnonzero(positions % width == 0)
        ranked = disjoint[
            np.lexsort((frequencies[ngram_ids[disjoint]], item_idx[disjoint]))
        ]
        anchors = ranked[
            concat_ranges(0, np.bincount(item_idx[ranked]))
            <= max_edits[item_idx[ranked]]
        ]
        anchors = anchors[np.argsort(ngrams[anchors])]
        self.keys = ngrams[anchors]
        self.owner = item_idx[anchors]
        self.places = positions[anchors]
        self.known_keys = _HashFilter(self.keys)
        self.reach_offsets = lengths_to_offsets(self.reach[self.owner])

    def alignments(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate starts, accurate to within the item's edit limit, and their item indices.

        An edit changes at most ``width`` of an item's n-grams, so an anchor with too few of them
        nearby cannot be part of a match and is pruned before verification.
        """
        ngrams = hash_windows(words, self.width).view(np.int64)
        hits = np.flatnonzero(self.known_keys.may_hold(ngrams))
        low, high = (
            np.searchsorted(self.keys, ngrams[hits], side) for side in ("left", "right")
        )
        batch_ids = (
            np.cumsum(self.reach_offsets[high] - self.reach_offsets[low])
            // _NGRAM_BATCH_SIZE
        )
        candidates = []
        for batch in np.split(
            np.arange(len(hits)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            counts = high[batch] - low[batch]
            anchors = concat_ranges(low[batch], counts)
            positions = np.repeat(hits[batch], counts)
            item_idx = self.owner[anchors]
            starts = positions - self.places[anchors]
            context_sizes = self.reach[item_idx]
            context = ngrams.take(
                concat_ranges(starts - self.edits[item_idx], context_sizes), mode="clip"
            )
            hit_cumsum = lengths_to_offsets(
                self.known_grams.may_hold(context + np.repeat(item_idx, context_sizes))
            )
            can_match = (
                np.diff(hit_cumsum[lengths_to_offsets(context_sizes)])
                >= self.least_grams[item_idx]
            )
            text_starts = offsets[
                np.searchsorted(offsets, positions[can_match], "right") - 1
            ]
            starts = np.maximum(starts[can_match], text_starts)
            candidates.append(np.unique(starts << 32 | self.items[item_idx[can_match]]))
        return np.divmod(np.concatenate(candidates), 2**32)


class PassageIndex:
    """An index for fuzzy matching of ``items`` in texts, ignoring case, punctuation and whitespace.

    An item of ``n`` words matches within ``n * max_edit_rate`` word insertions, deletions or
    substitutions. Every such match is found, wherever its edits fall; ``recall`` and ``seed`` affect
    only the LSH buckets. Items shorter than ``min_words`` are skipped, as they would match by chance.
    """

    def __init__(
        self,
        items: Sequence[str],
        max_edit_rate: float,
        recall: float,
        min_words: int,
        seed: int,
    ):
        words = tokenize_alphanumeric(list(items))
        self._items = np.split(words.hashes(), words.offsets()[1:-1])
        self._lengths = np.array([len(item) for item in self._items])
        self._edits = np.floor(self._lengths * max_edit_rate + 1e-9).astype(int)
        eligible = [
            i
            for i in np.argsort(self._lengths)
            if self._lengths[i] >= max(min_words, 1)
        ]
        self._groups = []
        for size, members in groupby(
            eligible, lambda i: _window_size(self._lengths[i])
        ):
            *_, longest = indices = list(members)
            max_edits = self._edits[longest]
            embedding = calibrate(size, self._lengths[longest], max_edits, recall, seed)
            group = _SizeGroup(
                {i: self._items[i] for i in indices}, size, max_edits, embedding
            )
            self._groups.append(group)
        # Fall back to unigram anchors when the allowed edits could change every bigram.
        widths = np.where(self._lengths // 2 > self._edits, 2, 1)
        self._anchors = [
            _Anchors({i: self._items[i] for i in indices}, width, self._edits[indices])
            for width in (1, 2)
            if (indices := [i for i in eligible if widths[i] == width])
        ]

    def search(self, texts: list[str]) -> list[list[Match]]:
        """Return each text's best match per item, sorted by item. Ties go to the earliest passage."""
        words = tokenize_alphanumeric(texts)
        hashes, offsets = words.hashes(), words.offsets()
        best_matches: list[dict[int, Match]] = [{} for _ in texts]
        for row, item, segment in self._candidates(hashes, offsets):
            length = int(self._lengths[item])
            max_edits = self._edits[item]
            search_start = offsets[row] + max(segment * length - max_edits, 0)
            search_end = min(
                offsets[row] + (segment + 2) * length + max_edits, offsets[row + 1]
            )
            distance, start, end = find_nearest_passage(
                self._items[item], hashes[search_start:search_end]
            )
            if distance <= max_edits and end > start:
                span = (
                    words.starts[search_start + start],
                    words.ends[search_start + end - 1],
                )
                match = Match(
                    item, length, distance, *(span - words.text_offsets[row]).tolist()
                )
                best_matches[row][item] = min(match, best_matches[row].get(item, match))
        return [sorted(matches.values()) for matches in best_matches]

    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """Return candidates to verify as (text, item, item-length segment where the window starts)."""
        pad_length = max((group.size for group in self._groups), default=0)
        padded = np.append(hashes, np.full(pad_length, _PADDING_TOKEN, np.uint64))
        bigrams = hash_windows(padded, 2).view(np.int64)
        row_ids = segment_ids(offsets)
        hits = [group.collisions(padded, bigrams) for group in self._groups]
        hits += [anchors.alignments(hashes, offsets) for anchors in self._anchors]
        candidates = set()
        for starts, items in hits:
            starts, items = starts[starts < len(hashes)], items[starts < len(hashes)]
            segments = (starts - offsets[row_ids[starts]]) // self._lengths[items]
            candidates.update(
                zip(row_ids[starts].tolist(), items.tolist(), segments.tolist())
            )
        return candidates


def _window_size(length: int) -> int:
    """Round ``length`` down to the nearest window size in a geometric progression."""
    size = 1
    while (next_size := math.ceil(size * _SIZE_GROWTH)) <= length:
        size = next_size
    return size
