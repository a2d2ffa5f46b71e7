"""Fuzzy-match words against a lexicon within a bounded edit distance.

A Levenshtein automaton accepts the words within a given edit distance of one term. Intersecting it
with the lexicon's trie runs the automata for all terms at once: a state is the set of reachable
trie nodes, each with its minimum edit distance. States are assigned ids on first use to build a
transition table lazily, and lookups in that table are vectorized across all words in a batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

STEM_WILDCARD = "*"

_DEAD, _START, _UNKNOWN = 0, 1, -1

_State = tuple[tuple[int, int], ...]


def edit_budget(term: str) -> int:
    """Return a term's maximum edit distance. It is lower for stems, which are short prefixes."""
    length = len(term.removesuffix(STEM_WILDCARD))
    return (
        int(length >= 7)
        if term.endswith(STEM_WILDCARD)
        else (length >= 4) + (length >= 9)
    )


@dataclass
class _TrieNode:
    children: dict[int, int] = field(default_factory=dict)
    terms: list[int] = field(default_factory=list)
    budget: int = 0
    takes_any_ending: bool = False


class LexiconAutomaton:
    """Matches words to the closest term. A term ending in ``*`` is a stem and allows any suffix."""

    def __init__(self, terms: Sequence[str]):
        self.terms = list(terms)
        alphabet = sorted({ord(char) for term in terms for char in term})
        self._symbols = np.zeros(max(alphabet, default=0) + 2, np.int64)
        self._symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        self._trie = [_TrieNode()]
        for term_id, term in enumerate(terms):
            self._insert(term_id, term)
        # Only stems can match beyond this length, so further characters don't affect the result.
        self._horizon = (
            max((len(term) + edit_budget(term) for term in terms), default=0) + 1
        )

        self._states: list[_State] = []
        self._numbers: dict[_State, int] = {}
        self._table = np.full((64, len(alphabet) + 1), _UNKNOWN, np.int32)
        self._accepts = np.full((64, 2), _UNKNOWN, np.int32)
        self._number({})
        self._number({0: 0})

    def match(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices, term ids and edit distances of the words that match.

        Each word is ``code_points[start:end]``. The lowest edit distance is preferred, then a whole
        word over a stem, then the earlier term.
        """
        final_states = np.full(len(starts), _DEAD, np.int32)
        word_indices = np.arange(len(starts))
        positions = starts
        states = np.full(len(starts), _START, np.int32)
        for _ in range(self._horizon):
            states = self._advance(
                states, self._symbols.take(code_points[positions], mode="clip")
            )
            final_states[word_indices] = states
            active = np.flatnonzero(
                (states != _DEAD) & (positions + 1 < ends[word_indices])
            )
            word_indices = word_indices[active]
            positions = positions[active] + 1
            states = states[active]
        matched = np.flatnonzero(self._accepts[:, 0].take(final_states) != _UNKNOWN)
        return matched, *self._accepts[final_states[matched]].T

    def _insert(self, term_id: int, term: str) -> None:
        path = [self._trie[0]]
        for char in term:
            child_id = path[-1].children.setdefault(
                int(self._symbols[ord(char)]), len(self._trie)
            )
            if child_id == len(self._trie):
                self._trie.append(_TrieNode(takes_any_ending=char == STEM_WILDCARD))
            path.append(self._trie[child_id])
        path[-1].terms.append(term_id)
        for node in path:
            node.budget = max(node.budget, edit_budget(term))

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        n_symbols = self._table.shape[1]
        flat_indices = states * n_symbols + symbols
        for index in np.unique(
            flat_indices[self._table.take(flat_indices) == _UNKNOWN]
        ).tolist():
            state_id, symbol = divmod(index, n_symbols)
            next_state_id = self._number(self._read(self._states[state_id], symbol))
            self._table[state_id, symbol] = next_state_id
        return self._table.take(flat_indices)

    def _read(self, state: _State, symbol: int) -> dict[int, int]:
        """Return the nodes reachable by inserting, matching or substituting ``symbol``."""
        reachable: dict[int, int] = {}
        for node_id, edits in state:
            node = self._trie[node_id]
            self._offer(reachable, node_id, edits + (not node.takes_any_ending))
            for edge_symbol, child_id in node.children.items():
                self._offer(reachable, child_id, edits + (edge_symbol != symbol))
        return reachable

    def _offer(self, reachable: dict[int, int], node_id: int, edits: int) -> bool:
        if improved := edits < reachable.get(node_id, self._trie[node_id].budget + 1):
            reachable[node_id] = edits
        return improved

    def _number(self, reachable: dict[int, int]) -> int:
        """Add the nodes reachable by deletions and return the id of the resulting state."""
        pending = list(reachable)
        while pending:
            node_id = pending.pop()
            for child_id in self._trie[node_id].children.values():
                edits = reachable[node_id] + (not self._trie[child_id].takes_any_ending)
                if self._offer(reachable, child_id, edits):
                    pending.append(child_id)
        state = tuple(sorted(reachable.items()))
        if state not in self._numbers:
            if len(self._states) == len(self._table):
                self._table, self._accepts = _grow_table(self._table), _grow_table(
                    self._accepts
                )
            self._accepts[len(self._states)] = self._nearest(state)
            self._numbers[state] = len(self._states)
            self._states.append(state)
        return self._numbers[state]

    def _nearest(self, state: _State) -> tuple[int, int]:
        matches = [
            (edits, self._trie[node_id].takes_any_ending, term_id)
            for node_id, edits in state
            for term_id in self._trie[node_id].terms
            if edits <= edit_budget(self.terms[term_id])
        ]
        edits, _, term_id = min(matches, default=(_UNKNOWN, False, _UNKNOWN))
        return term_id, edits


def _grow_table(table: np.ndarray) -> np.ndarray:
    return np.concatenate([table, np.full_like(table, _UNKNOWN)])
