"""Learn an abuse lexicon from labelled documents and use it to score a corpus.

Scoring is one pass without a shuffle; see `abuse` for the model and `lexicon` for the matching.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, md5, xxhash64

from martwright.llm.abuse import AbuseModel, Hit, tokenize_normalized
from martwright.llm.batches import iter_chunks, column, chunked_udf, as_utf8_text
from martwright.llm.lexicon import STEM_WILDCARD
from martwright.session import materialize

THRESHOLD = 0.7
MAX_EXAMPLES = 20_000
MAX_CANDIDATE_TERMS = 20_000
STEM_LENGTHS = range(3, 9)
TERM_LENGTHS = range(3, 31)

_MIN_SUPPORT = 3
_HIGH_CONFIDENCE_SUPPORT = 10
_MIN_LIFT = 8
_HITS_TO_COVER = 2
_STEM_DISCOUNT = 0.8

_HIT_FIELDS = "start: long, end: long, word: string, term: string, edits: int"


def score_toxicity(
    docs: DataFrame,
    model: AbuseModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` (0 or 1) and scored ``hits`` for each input row.

    The score depends only on the text. Null or empty texts score the same as a text with no hits,
    and long texts are never truncated. Null and duplicate ids pass through, other columns are
    ignored, and empty input gives empty output.
    """
    scored = docs.select(
        column(id_column).alias("doc_id"),
        _predict_toxicity(model, text_column).alias("x"),
    )
    predicted = (col("x.score") >= threshold).cast("int")
    return scored.select("doc_id", "x.score", predicted.alias("predicted"), "x.hits")


def drop_toxic(
    docs: DataFrame,
    model: AbuseModel,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Drop the rows that `score_toxicity` predicts to be toxic, leaving the rest unchanged."""
    return docs.filter(_predict_toxicity(model, text_column)["score"] < threshold)


def _predict_toxicity(model: AbuseModel, text_column: str) -> Column:
    no_hits_result = (model.text_score(model.hit_scores([])), [])

    def score_hits(hits: list[Hit]) -> tuple[float, list[tuple]]:
        scores = model.hit_scores(hits)
        return model.text_score(scores), [
            (*x[:-1], p) for x, p in zip(hits, scores.tolist())
        ]

    def score_batch(texts: pa.Array) -> list[tuple]:
        return [
            score_hits(hits) if hits else no_hits_result
            for hits in model.hits(texts.to_pylist())
        ]

    result_schema = (
        f"struct<score: double, hits: array<struct<{_HIT_FIELDS}, score: double>>>"
    )
    return chunked_udf(score_batch, result_schema)(as_utf8_text(text_column))


def train_abuse_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    known_terms: Sequence[str] = (),
    max_examples: int = MAX_EXAMPLES,
    max_candidate_terms: int = MAX_CANDIDATE_TERMS,
) -> AbuseModel:
    """Learn terms to extend ``known_terms``, benign words that resemble them, and model weights.

    Training uses at most ``max_examples`` labelled documents, sampled by id hash. The lexicon is
    selected from the top ``max_candidate_terms`` terms by toxic document frequency. These limits
    bound the single broadcast and the data collected to the driver. Null ids and labels are
    skipped. Duplicate ids or texts count once, as toxic if any duplicate is. With no examples,
    the model matches only ``known_terms``.
    """
    doc_labels = labels.select(
        column(id_column).alias("id"),
        column(label_column).cast("boolean").alias("toxic"),
    )
    doc_labels = doc_labels.dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = doc_labels.orderBy(xxhash64("id"), "id").limit(max_examples)
    texts = docs.select(
        column(id_column).alias("id"), as_utf8_text(text_column).alias("text")
    )
    examples = texts.join(broadcast(sampled_labels), "id").groupBy("text")
    examples = materialize(
        examples.agg(F.max("toxic").alias("toxic")), "toxicity-examples"
    )

    ambiguity = _learn_terms(examples, max_candidate_terms)
    model = AbuseModel(sorted({*known_terms, *ambiguity}), ambiguity=ambiguity)
    find_hits = chunked_udf(
        lambda texts: model.hits(texts.to_pylist()),
        f"array<struct<{_HIT_FIELDS}, features: array<double>>>",
    )
    rows = sorted(
        examples.select(md5("text"), "toxic", find_hits("text").alias("hits")).collect()
    )
    benign_words = _learn_benign_words(
        (row.toxic, {hit.word for hit in row.hits}) for row in rows
    )
    benign_words -= set(known_terms)
    hits = [
        [Hit(*hit) for hit in row.hits if hit.word not in benign_words] for row in rows
    ]
    return replace(model, innocent=benign_words).fitted(
        hits, [row.toxic for row in rows]
    )


def _learn_benign_words(examples: Iterable[tuple[bool, set[str]]]) -> frozenset[str]:
    """Return words that occur mostly in clean texts. Words seen in only one text are excluded, so
    the weights are fitted on the rate of unseen false positives expected in new texts.
    """
    doc_counts = {False: Counter(), True: Counter()}
    for is_toxic, words in examples:
        doc_counts[is_toxic].update(words)
    return frozenset(
        x
        for x, n_clean in doc_counts[False].items()
        if n_clean > max(doc_counts[True][x], 1)
    )


def _term_counts(texts: pa.Array) -> list[Counter]:
    """Count the occurrences of each word and stem in each text."""
    words = tokenize_normalized(texts.to_pylist())
    normalized = words.data.tobytes().decode("utf-32-le")
    counts_by_doc = []
    for start, end in pairwise(words.text_offsets.tolist()):
        counts = Counter(
            word for word in normalized[start:end].split() if len(word) in TERM_LENGTHS
        )
        for word, count in list(counts.items()):
            for length in STEM_LENGTHS:
                if length > len(word):
                    break
                stem = word[:length] + STEM_WILDCARD
                counts[stem] = counts.get(stem, 0) + count
        counts_by_doc.append(counts)
    return counts_by_doc


def _count_term_usage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per term: toxic document frequency, and toxic and clean occurrences."""
    for batch in batches:
        labels = iter(batch["toxic"].to_pylist())
        for texts in iter_chunks(batch["text"]):
            support = Counter()
            occurrences = {True: Counter(), False: Counter()}
            for term_counts, is_toxic in zip(_term_counts(texts), labels):
                occurrences[is_toxic].update(term_counts)
                support.update(term_counts.keys() if is_toxic else ())
            terms = list(support.keys() | occurrences[False].keys())
            counters = {
                "support": support,
                "abusive": occurrences[True],
                "harmless": occurrences[False],
            }
            columns = {
                name: [counter.get(x, 0) for x in terms]
                for name, counter in counters.items()
            }
            if terms:
                yield pa.record_batch({"term": terms, **columns})


def _learn_terms(examples: DataFrame, max_candidates: int) -> dict[str, float]:
    """Select terms that cover the toxic texts, mapped to their fraction of clean occurrences."""
    n_toxic, n_clean = examples.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    term_stats = (
        examples.mapInArrow(
            _count_term_usage, "term string, support long, abusive long, harmless long"
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in ("support", "abusive", "harmless")))
        .filter(
            f"support >= {_MIN_SUPPORT} AND abusive * {n_clean} > harmless * {_MIN_LIFT * n_toxic}"
        )
    )
    top_terms = term_stats.orderBy(desc("support"), "term").limit(max_candidates)
    candidates = dict(
        top_terms.selectExpr("term", "harmless / (harmless + abusive)").collect()
    )

    def count_candidates(texts: pa.Array) -> list[list[tuple[str, int]]]:
        return [
            [x for x in counts.items() if x[0] in candidates]
            for counts in _term_counts(texts)
        ]

    candidate_counts = examples.filter("toxic").select(
        chunked_udf(count_candidates, "map<string, int>")("text")
    )
    terms = _greedy_cover([row[0] for row in candidate_counts.collect()], candidates)
    stems = tuple(
        term.removesuffix(STEM_WILDCARD)
        for term in terms
        if term.endswith(STEM_WILDCARD)
    )
    word_forms = (
        x for x in candidates if x.startswith(stems) and not x.endswith(STEM_WILDCARD)
    )
    return {term: candidates[term] for term in (*terms, *word_forms)}


def _greedy_cover(
    counts_by_doc: list[Mapping[str, int]], ambiguity: Mapping[str, float]
) -> list[str]:
    """Run greedy set cover, repeatedly selecting the term found in the most uncovered toxic texts.

    Rare words that happen to occur in a heavily duplicated toxic text rank below its abusive
    terms, which also occur in other texts. Once those are selected, the rare words add no gain.
    """
    inverted_index = defaultdict(list)
    for doc_index, term_counts in enumerate(counts_by_doc):
        for term in term_counts:
            inverted_index[term].append(doc_index)
    hit_counts = [0] * len(counts_by_doc)

    def build_heap_entry(term: str) -> tuple[float, int, str]:
        gain = sum(
            hit_counts[doc_index] < _HITS_TO_COVER for doc_index in inverted_index[term]
        )
        gain *= 1 - ambiguity[term]
        return (
            -gain * (_STEM_DISCOUNT if term.endswith(STEM_WILDCARD) else 1),
            -len(term),
            term,
        )

    heap = sorted(map(build_heap_entry, inverted_index))
    selected = []
    while heap and heap[0][0] < 0:
        cached_entry = heapq.heappop(heap)
        term = cached_entry[-1]
        if any(_terms_overlap(term, other) for other in selected):
            continue
        if (current_entry := build_heap_entry(term)) != cached_entry:
            heapq.heappush(heap, current_entry)
            continue
        if -cached_entry[0] >= _MIN_SUPPORT or (
            len(inverted_index[term]) >= _HIGH_CONFIDENCE_SUPPORT
            and not ambiguity[term]
        ):
            selected.append(term)
            for doc_index in inverted_index[term]:
                hit_counts[doc_index] += counts_by_doc[doc_index][term]
    return selected


def _terms_overlap(left: str, right: str) -> bool:
    """Return whether either term is a stem of the other, so both would match the same words."""
    pairs = ((left, right), (right, left))
    return any(
        stem.endswith(STEM_WILDCARD) and term.startswith(stem[:-1])
        for stem, term in pairs
    )
