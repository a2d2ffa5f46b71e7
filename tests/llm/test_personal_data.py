"""Tests for PII detection and masking. All addresses, card numbers and phone numbers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from martwright.llm.personal_data import (
    PII_KINDS,
    find_personal_data,
    identifiers,
    mask_personal_data,
)
from martwright.llm.spans import span_summary
from martwright.llm.transducers import DEOBFUSCATION_STEPS, RewrittenText
from tests.llm.corpus import (
    create_documents,
    create_edge_case_documents,
    create_edge_case_rows,
)
from tests.support import to_multiset


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(value: str) -> bool:
        doubled = (
            n * (1 + position % 2)
            for position, n in enumerate(reversed(extract_digits(value)))
        )
        return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda x: max(map(int, x.split("."))) <= 255),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda x: 14 <= len(extract_digits(x)) <= 19 and is_luhn_valid(x),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda x: 10 <= len(extract_digits(x)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    *"a@._+- ()0é😀İ​",
    "a@b.c",
    "1.2",
    "256.",
    "4111 1111 ",
    "55555",
    " at ",
    "[dot]",
    "one",
]


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_unobfuscated_spans_match_reference_and_all_spans_are_in_bounds(text):
    spans = identifiers(text)
    assert [span[:3] for span in spans if span.base] == reference_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    "disguise, kind, value",
    [
        (
            "jo.doe [at] mail (dot) example [DOT] org",
            "email",
            "jo.doe@mail.example.org",
        ),
        ("jo dot doe at example dot com", "email", "jo.doe@example.com"),
        ("jo AT example.com", "email", "jo@example.com"),
        ("jo at example [dot] com", "email", "jo@example.com"),
        ("jo @ example . com", "email", "jo@example.com"),
        ("ana arroba ejemplo punto es", "email", "ana@ejemplo.es"),
        ("jо＠ехаmрlе．соm", "email", "jo@example.com"),
        ("j​o@exam­ple.com", "email", "jo@example.com"),
        ("192[.]0[.]2[.]17", "ip", "192.0.2.17"),
        ("one nine two dot zero dot two dot seven", "ip", "192.0.2.7"),
        ("４１１１ １１１１ ١١١١ 𝟏𝟏𝟏𝟏", "card", "4111 1111 1111 1111"),
        ("4lll-1111-1l11-1111", "card", "4111-1111-1111-1111"),
        ("Four one one one 1111 1111 1111", "card", "41111111 1111 1111"),
        ("plus one 202 five five five oh one four three", "phone", "+1202 5550143"),
        ("+49 drei null fünf fünf fünf null eins vier", "phone", "+49 30555014"),
    ],
)
def test_detects_obfuscated_pii_at_source_offsets(disguise, kind, value):
    text = f"İﬁ😀​ write (at) two: {disguise}, thanks"
    [span] = identifiers(text)
    assert (span.kind, text[span.start : span.end], span.value) == (
        kind,
        disguise,
        value,
    )
    assert not span.base


@pytest.mark.parametrize(
    "text",
    [
        "see it at example.com today",
        "we met at one point and left at two",
        "one or two of the nine came, plus four more",
    ],
)
def test_no_false_positives_in_ordinary_prose(text):
    assert identifiers(text) == []


def test_word_after_unobfuscated_number_is_not_parsed_as_digit():
    assert [span.value for span in identifiers("+1 (202) 555-0143 un ami")] == [
        "+1 (202) 555-0143"
    ]


@pytest.mark.parametrize("piece", ["1", "a", "+1 ", "a at "])
def test_scans_long_non_matching_input_in_linear_time(piece):
    assert identifiers(piece * (500_000 // len(piece)) + "x") == []


def test_unchanged_characters_map_to_themselves():
    source = "ﬁve [at] x​y"
    deobfuscated = RewrittenText(source, DEOBFUSCATION_STEPS)
    source_slices = [
        source[slice(*deobfuscated.source_span(n, n + 1))]
        for n in range(len(deobfuscated.text))
    ]
    assert list(zip(deobfuscated.text, source_slices)) == [
        ("5", "ﬁve"),
        ("@", " [at] "),
        ("x", "x"),
        ("y", "y"),
    ]


def test_detects_and_masks_pii_in_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark, "to: jo [at] example.org")
    spans_df = find_personal_data(docs_df)
    assert to_multiset(spans_df, "doc_id", "size(spans)") == to_multiset(
        zip([1, 2, 3, 4, 4, None, 6], [0] * 3 + [1] * 4)
    )
    masked_df = mask_personal_data(docs_df)
    assert masked_df.columns == docs_df.columns
    assert to_multiset(masked_df, "doc_id", "text") == to_multiset(
        row[:2] for row in create_edge_case_rows("to: [EMAIL]")
    )
    assert find_personal_data(docs_df.limit(0)).count() == 0


def test_summary_counts_and_hashes_only_unobfuscated_spans(spark):
    spans_df = find_personal_data(
        create_documents(spark, [None, "😀 1.2.3.4@a.b, c(at)d.e"])
    )
    base_spans = "email:2:13,ip:2:9"
    assert to_multiset(
        spans_df.select(*span_summary(col("spans"), PII_KINDS))
    ) == to_multiset(
        [
            (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
            (
                1,
                1,
                0,
                0,
                hashlib.sha256(base_spans.encode()).hexdigest(),
                f"{base_spans},email:15:23",
            ),
        ]
    )
