"""Find and remove documents that contain exact or edited copies of evaluation benchmark items.

The items are indexed (see `cgk`) and the index is sent to the executors, so documents are never
shuffled. Each index covers about `MAX_BLOCK_BYTES` of items; larger benchmarks are searched in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    inline,
    lit,
    octet_length,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from martwright.llm.batches import column, chunked_udf, as_utf8_text
from martwright.llm.cgk import PassageIndex
from martwright.operators.frames import union_all
from martwright.session import materialize

MAX_BLOCK_BYTES = 8 * 2**20


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy matching settings for benchmark items; see `cgk.PassageIndex`."""

    max_edit_rate: float = 0.2
    recall: float = 0.99
    min_words: int = 5
    seed: int = 0


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    id_column: str = "doc_id",
    text_column: str = "text",
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Return one row per ``docs`` row and ``benchmark`` item (``item_id``, ``text``) it contains.

    The columns are ``doc_id``, ``item_id``, ``item_words``, ``edit_distance`` in words, and the
    ``start`` and ``end`` code point offsets of the closest passage. Ties go to the earliest passage.

    Null or empty documents and items never match. Texts are searched in full, regardless of length.
    Null and duplicate IDs pass through; duplicate benchmark rows count once. Other columns are
    ignored. If either input is empty, so is the result.
    """
    block_results = []
    for matches, is_last in _iter_block_matches(
        benchmark, tolerance, text_column, max_block_bytes
    ):
        doc_matches = docs.select(
            column(id_column).alias("doc_id"), matches.alias("matches")
        )
        doc_matches = doc_matches.select("doc_id", inline("matches"))
        block_results.append(
            doc_matches if is_last else materialize(doc_matches, "contamination")
        )
    return union_all(block_results)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    text_column: str = "text",
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that `find_contamination` would match and return the rest unchanged."""
    for matches, is_last in _iter_block_matches(
        benchmark, tolerance, text_column, max_block_bytes
    ):
        docs = docs.filter(size(matches) == 0)
        docs = docs if is_last else materialize(docs, "decontaminated")
    return docs


def _iter_block_matches(
    benchmark: DataFrame,
    tolerance: MatchTolerance,
    text_column: str,
    max_block_bytes: int,
) -> Iterator[tuple[Column, bool]]:
    """Yield a column of matches for each block of items, and whether it is the last block.

    Callers materialize every block's result except the last, so only one index is in memory at a time.
    """
    items = benchmark.select("item_id", as_utf8_text("text").alias("text"))
    total_bytes = items.select(zeroifnull(F.sum(octet_length("text") + 16))).first()[0]
    num_blocks = max(math.ceil(total_bytes / max_block_bytes), 1)
    return_type = (
        f"array<struct<item_id: {items.schema['item_id'].dataType.simpleString()},"
        " item_words: int, edit_distance: int, start: long, end: long>>"
    )
    for block in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        )
        matcher = _BenchmarkMatcher(block_items.distinct().collect(), tolerance)
        yield chunked_udf(matcher, return_type)(
            as_utf8_text(text_column)
        ), block == num_blocks - 1


class _BenchmarkMatcher:
    def __init__(self, items: list[tuple], tolerance: MatchTolerance):
        self._ids = [item_id for item_id, _ in items]
        self._index = PassageIndex([text for _, text in items], **asdict(tolerance))

    def __call__(self, texts: pa.Array) -> list[list[tuple]]:
        matches_by_text = self._index.search(texts.to_pylist())
        return [
            [(self._ids[match.item], *match[1:]) for match in matches]
            for matches in matches_by_text
        ]
