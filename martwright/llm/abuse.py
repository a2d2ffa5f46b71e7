"""Score text toxicity from lexicon hits and their context.

Each hit's score is the product of two logistic scores. The term score uses spelling and nearby hits
to estimate whether the match is genuine. The intent score uses the context window to discount
quoted, reported or negated uses. A text is toxic if any of its hits is abusive.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np

from martwright.llm.arrays import find_true_runs
from martwright.llm.lexicon import STEM_WILDCARD, LexiconAutomaton
from martwright.llm.optimizer import minimize
from martwright.llm.words import (
    SPACE_CODE_POINT,
    TokenizedBatch,
    to_code_points,
    normalize_code_points,
)

CONTEXT_WORDS = 5
NEARBY_WORDS = 200

# Leetspeak characters and the letters they represent within a word.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

# Reported speech, second-person and negation cues in English, German, French and Spanish.
REPORTING_WORDS = frozenset(
    "said says wrote called calls calling quoted quote word words term slur insult means"
    " sagte nannte wort dit traité mot dijo llamó palabra".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your youre yourself dich bist toi vous eres usted".split()
)
NEGATION_WORDS = frozenset("not never nobody isn aren kein keine jamais nunca".split())

# Prior weight for each feature. Training on labeled data adjusts these.
TERM_WEIGHTS = {
    "exact": 3.0,
    "stem": 2.0,
    "misspelled": 2.0,
    "edit_share": -15.0,
    "ambiguity": -5.0,
    "exact_nearby": 2.5,
    "misspelled_nearby": 2.5,
    "text_length": 0.0,
}
CONTEXT_WEIGHTS = {"quoted": -5.0, "reported": -4.5, "addressed": 2.0, "denied": -3.5}
PRIOR_WEIGHTS = (-4.0, *TERM_WEIGHTS.values(), *CONTEXT_WEIGHTS.values())

_INTENT_BIAS = 4.0
_PRIOR_STRENGTH = 1.0
_QUOTATION = re.compile(
    r'"[^"\n]{1,400}"|“[^”\n]{1,400}”|„[^“\n]{1,400}“|«[^»\n]{1,400}»'
    r"|(?<!\w)['‘][^'’\n]{1,80}['’](?!\w)|^>.*",
    re.MULTILINE,
)


class Hit(NamedTuple):
    """A lexicon match. ``features`` are ordered as in `TERM_WEIGHTS`, then `CONTEXT_WEIGHTS`."""

    start: int
    end: int
    word: str
    term: str
    edits: int
    features: Sequence[float]


def tokenize_normalized(texts: list[str]) -> TokenizedBatch:
    """Split texts into lowercase alphanumeric tokens, applying `LEET_SUBSTITUTIONS`."""
    code_points, offsets = to_code_points(texts)
    normalized = normalize_code_points(code_points)
    leet_table = np.zeros(128, np.uint32)
    leet_table[[ord(char) for char in LEET_SUBSTITUTIONS]] = [
        ord(x) for x in LEET_SUBSTITUTIONS.values()
    ]
    leet_idx = np.flatnonzero(leet_table.take(code_points, mode="clip"))
    in_word = (normalized[leet_idx - 1] != SPACE_CODE_POINT) & (
        normalized[leet_idx + 1] != SPACE_CODE_POINT
    )
    leet_idx = leet_idx[in_word | (normalized[leet_idx] != SPACE_CODE_POINT)]
    normalized[leet_idx] = leet_table[code_points[leet_idx]]
    return TokenizedBatch(
        normalized, offsets, *find_true_runs(normalized != SPACE_CODE_POINT)
    )


@dataclass(frozen=True)
class AbuseModel:
    """A lexicon-based abuse classifier. The default weights work without training.

    Attributes:
        terms: Lowercase words, and stems that end in ``*``.
        innocent: Allowlist of benign words that resemble a term but never count as hits.
        ambiguity: For each ambiguous term, the fraction of its occurrences in non-toxic texts.
        weights: The logit of a text without hits, followed by one weight per `Hit` feature.
    """

    terms: Sequence[str]
    innocent: frozenset[str] = frozenset()
    ambiguity: Mapping[str, float] = field(default_factory=dict)
    weights: Sequence[float] = PRIOR_WEIGHTS

    @cached_property
    def _automaton(self) -> LexiconAutomaton:
        return LexiconAutomaton(self.terms)

    def hits(self, texts: list[str]) -> list[list[Hit]]:
        """Return the lexicon hits for each text, in order of occurrence."""
        tokens = tokenize_normalized(texts)
        decoded = tokens.data.tobytes().decode("utf-32-le")
        offsets = tokens.offsets()

        def get_words(first: int, stop: int) -> list[str]:
            return [
                decoded[tokens.starts[pos] : tokens.ends[pos]]
                for pos in range(first, stop)
            ]

        def build_hits(row: int, matches: list[list[int]]) -> Iterator[Hit]:
            quote_bounds = [
                bound
                for quote in _QUOTATION.finditer(texts[row])
                for bound in quote.span()
            ]
            positions = [pos for pos, _, _ in matches]
            matched_words = [get_words(pos, pos + 1)[0] for pos in positions]
            for word, (pos, term_id, edits) in zip(matched_words, matches):
                term = self.terms[term_id]
                start = int(tokens.starts[pos] - tokens.text_offsets[row])
                first, stop = (
                    bisect_right(positions, pos + x * NEARBY_WORDS) for x in (-1, 1)
                )
                before = get_words(max(pos - CONTEXT_WORDS, offsets[row]), pos)
                after = get_words(
                    pos + 1, min(pos + 1 + CONTEXT_WORDS, offsets[row + 1])
                )
                nearby = {
                    matched_words[i]: matches[i][2] > 0 for i in range(first, stop)
                }
                del nearby[word]
                features = (
                    *self._term_features(term, edits, list(nearby.values())),
                    math.log2(max((offsets[row + 1] - offsets[row]) / NEARBY_WORDS, 1)),
                    *_context_features(
                        bisect_right(quote_bounds, start) % 2 == 1, before, after
                    ),
                )
                yield Hit(start, start + len(word), word, term, edits, features)

        all_matches = np.stack(
            self._automaton.match(tokens.data, tokens.starts, tokens.ends), axis=1
        )
        all_matches = all_matches[
            [
                self.innocent.isdisjoint(get_words(x, x + 1))
                for x in all_matches[:, 0].tolist()
            ]
        ]
        by_text = np.split(
            all_matches, np.searchsorted(all_matches[:, 0], offsets[1:])
        )[:-1]
        return [
            list(build_hits(i, group.tolist())) if len(group) else []
            for i, group in enumerate(by_text)
        ]

    def hit_scores(self, hits: Sequence[Hit]) -> np.ndarray:
        """Return the probability that each hit is abusive."""
        p_term, p_intent = _probability_factors(
            np.array(self.weights), _feature_matrix(hits)
        )
        return p_term * p_intent

    def text_score(self, hit_scores: np.ndarray) -> float:
        """Return the probability that a text is toxic, combining its hit scores with noisy-OR."""
        return float(1 - _sigmoid(-self.weights[0]) * np.prod(1 - hit_scores))

    def fitted(
        self, hits: Sequence[Sequence[Hit]], is_toxic: Sequence[bool]
    ) -> AbuseModel:
        """Return a copy with weights fitted to text-level labels, regularized toward the prior."""
        features = _feature_matrix([hit for text_hits in hits for hit in text_hits])
        text_ids = np.repeat(
            np.arange(len(hits)), np.array([len(text_hits) for text_hits in hits], int)
        )
        prior = np.array(PRIOR_WEIGHTS)
        labels = np.array(is_toxic, bool)

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            p_term, p_intent = _probability_factors(weights, features)
            p_abusive = p_term * p_intent
            p_base = _sigmoid(weights[0])
            p_clean = (1 - p_base) * np.exp(
                np.bincount(text_ids, np.log1p(-p_abusive), len(labels))
            )
            text_grad = np.where(labels, -p_clean / (1 - p_clean), 1.0)
            hit_grad = text_grad[text_ids] * p_abusive / (1 - p_abusive)
            grads = [
                [text_grad.sum() * p_base],
                (hit_grad * (1 - p_term)) @ features[:, : len(TERM_WEIGHTS)],
                (hit_grad * (1 - p_intent)) @ features[:, len(TERM_WEIGHTS) :],
            ]
            return np.concatenate(grads) + _PRIOR_STRENGTH * (weights - prior)

        return replace(
            self, weights=tuple(minimize(compute_gradient, prior, 400, 0.1).tolist())
        )

    def _term_features(
        self, term: str, edits: int, nearby_misspelled: list[bool]
    ) -> list[float]:
        is_stem = term.endswith(STEM_WILDCARD)
        match_flags = [not edits and not is_stem, not edits and is_stem, edits > 0]
        nearby_counts = [
            min(nearby_misspelled.count(flag), 3) for flag in (False, True)
        ]
        return list(
            map(
                float,
                [
                    *match_flags,
                    edits / len(term),
                    self.ambiguity.get(term, 0),
                    *nearby_counts,
                ],
            )
        )


def _context_features(
    is_quoted: bool, before: list[str], after: list[str]
) -> list[float]:
    return [
        float(is_quoted),
        float(not REPORTING_WORDS.isdisjoint(before + after)),
        float(not SECOND_PERSON_WORDS.isdisjoint(before + after)),
        float(not NEGATION_WORDS.isdisjoint(before)),
    ]


def _feature_matrix(hits: Sequence[Hit]) -> np.ndarray:
    return np.array([hit.features for hit in hits]).reshape(-1, len(PRIOR_WEIGHTS) - 1)


def _probability_factors(
    weights: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    term_scores, context_scores = np.split(
        features * weights[1:], [len(TERM_WEIGHTS)], axis=1
    )
    return _sigmoid(term_scores.sum(axis=1)), _sigmoid(
        _INTENT_BIAS + context_scores.sum(axis=1)
    )


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
