"""Detect plain and obfuscated email addresses, IP addresses, card numbers and phone numbers.

Each text is scanned twice with the same patterns: once as is, and once after transducers normalize
homoglyphs, spelled-out digits and at/dot obfuscation. Matches from the second pass are mapped back
to source offsets, so a mask covers exactly the obfuscated text. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from martwright.llm.batches import column, text_udf, as_utf8_text
from martwright.llm.spans import mask_text
from martwright.llm.transducers import DEOBFUSCATION_STEPS, RewrittenText

PII_KINDS = ("email", "ip", "card", "phone")

# The lookbehinds don't affect matches; they keep the search linear on long runs of letters or digits.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_NEXT_EMAIL = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, base: boolean, value: string>>"
)


class PiiSpan(NamedTuple):
    """A span of PII. ``base`` is false if it was obfuscated; ``value`` is the deobfuscated text."""

    kind: str
    start: int
    end: int
    base: bool
    value: str


def find_personal_data(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each input row's ``doc_id`` and ``spans``, a `PiiSpan` list sorted by start and kind.

    Null and empty texts have no spans, and texts are never truncated. Null and duplicate ids pass
    through. Other columns are ignored, and empty input gives empty output.
    """
    spans = text_udf(identifiers, _SPANS_SCHEMA)(as_utf8_text(text_column))
    return docs.select(column(id_column).alias("doc_id"), spans.alias("spans"))


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace PII in ``text_column`` with placeholders such as ``[EMAIL]``, preserving nulls."""
    mask_udf = text_udf(
        lambda text: mask_text(text, [span[:3] for span in identifiers(text)]), "string"
    )
    has_text = column(text_column).isNotNull()
    return docs.withColumn(
        text_column, when(has_text, mask_udf(as_utf8_text(text_column)))
    )


def identifiers(text: str) -> list[PiiSpan]:
    """Return all plain PII matches in a text, plus obfuscated matches with a different span.

    A plain numeric match is never extended: an adjacent word such as "one" isn't read as a digit.
    """
    spans = {
        (kind, *match.span()): PiiSpan(kind, *match.span(), True, match[0])
        for kind, match in _detect(text)
    }
    deobfuscated = RewrittenText(text, DEOBFUSCATION_STEPS)
    if deobfuscated.text != text:
        boundaries = {
            (kind, offset)
            for kind, *span in spans
            if kind != "email"
            for offset in span
        }
        for kind, match in _detect(deobfuscated.text):
            span = deobfuscated.source_span(*match.span())
            if boundaries.isdisjoint((kind, offset) for offset in span):
                spans.setdefault((kind, *span), PiiSpan(kind, *span, False, match[0]))
    return sorted(
        spans.values(), key=lambda x: (x.start, PII_KINDS.index(x.kind), x.end)
    )


def _detect(text: str) -> Iterator[tuple[str, re.Match]]:
    if "@" in text:
        end = 0
        while match := _EMAIL.match(text, end) or _NEXT_EMAIL.search(text, end):
            yield "email", match
            end = match.end()
    if _DIGIT.search(text):
        yield from (("ip", x) for x in _IP.finditer(text) if _is_ip_address(x[0]))
        yield from (("card", x) for x in _CARD.finditer(text) if _is_card(x[0]))
        yield from (("phone", x) for x in _PHONE.finditer(text) if _is_phone(x[0]))


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT.findall(value))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 10 <= len(_DIGIT.findall(value)) <= 15
