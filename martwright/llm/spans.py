"""Summarize and mask the text spans reported by the PII and secret scans.

A span has a ``kind``, a ``start`` and an exclusive ``end``, as zero-based code point offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    concat_ws,
    sha2,
    size,
    transform,
    when,
)


def span_summary(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Build audit columns for sorted spans whose ``base`` field flags base pattern matches.

    Returns ``n_<kind>`` (the base span count per kind), ``base_sha256`` (a hash of the serialized
    base spans) and ``spans`` (all spans, serialized as comma-separated ``kind:start:end``).
    """
    base_spans = F.filter(spans, lambda span: span["base"])

    def count_kind(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return [
        *(count_kind(kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(_serialize_spans(base_spans), 256).alias("base_sha256"),
        _serialize_spans(spans).alias("spans"),
    ]


def _serialize_spans(spans: Column) -> Column:
    entries = transform(
        spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
    )
    return array_join(entries, ",")


def mask_text(text: str, spans: Sequence[tuple[str, int, int]]) -> str:
    """Replace each span with ``[KIND]``. Overlapping spans are merged and use the first kind."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def mask_column(text: Column, spans: Column) -> Column:
    """Apply `mask_text` to a column. Only texts with spans are sent to the Python worker."""

    def mask_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = [
            (
                mask_text(text, [(x["kind"], x["start"], x["end"]) for x in row_spans])
                if row_spans
                else None
            )
            for text, row_spans in zip(texts.to_pylist(), span_lists.to_pylist())
        ]
        return pa.array(results, pa.string())

    return coalesce(
        arrow_udf(mask_batch, "string")(when(size(spans) > 0, text), spans), text
    )
