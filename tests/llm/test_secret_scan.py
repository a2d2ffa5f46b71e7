"""All keys, tokens and passwords here are synthetic test data."""

import re
from random import Random

from martwright.llm.secret_scan import find_secrets, mask_live_secrets
from tests.llm.corpus import (
    create_documents,
    create_edge_case_documents,
    create_edge_case_rows,
)
from tests.support import to_multiset

FILE_SCHEMA = "doc_id long, owner string, repository string, text string"
TUTORIAL = "q8Zr2LmX0vTb5Kd7"
LEAKED = "Hn4Wc9PsY1uJe6Ga"


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 12),
        "access": ("(AKIA[A-Z0-9]+)", 18),
        "hex": ("([0-9a-f]+)", 16),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in rules.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_brute_force(spark):
    fragments = [
        *"=: \"'é😀\n",
        "Token",
        "API_KEY",
        "paſſword",
        "toKen=",
        "AKIA",
        "0123abcd",
        "Z9Z9Z9Z",
    ]
    rng = Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    spans_by_doc = dict(
        find_secrets(create_documents(spark, texts), "source", "doc_id").collect()
    )
    base_spans = [
        [(x.kind, x.start, x.end) for x in spans_by_doc[n] if x.base]
        for n in range(len(texts))
    ]
    assert base_spans == [reference_spans(text) for text in texts]
    assert {kind for spans in base_spans for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_verdict_depends_on_owner_count_not_repository_count(frame):
    files_df = frame(
        FILE_SCHEMA,
        *(
            (n, owner, "app", f"token = '{TUTORIAL}'")
            for n, owner in enumerate(["a", "b", None])
        ),
        *((n, "c", f"fork-{n % 4}", f"PASSWORD: {LEAKED}") for n in range(10, 18)),
        (20, "d", "app", "api_key=your_api_key_here"),
    )
    spans_df = find_secrets(files_df, "owner", "repository").selectExpr("inline(spans)")
    assert to_multiset(spans_df, "verdict", "n_owners", "n_repositories") == {
        ("example", 3, 3): 3,
        ("live", 1, 4): 8,
        ("placeholder", 1, 1): 1,
    }
    assert to_multiset(mask_live_secrets(files_df, "owner", "repository"), "text") == {
        (f"token = '{TUTORIAL}'",): 3,
        ("PASSWORD: [ASSIGN]",): 8,
        ("api_key=your_api_key_here",): 1,
    }


def test_detects_extended_patterns_and_masks_overlapping_spans_once(spark):
    text = f"ghp_{LEAKED} db://me:{TUTORIAL}@host secret=9f3a61c07be2d458"
    docs = create_documents(spark, [text])
    spans = find_secrets(docs, "source", "doc_id").first().spans
    expected_kinds = [
        ("vendor", False),
        ("url_password", False),
        ("assign", True),
        ("hex", True),
    ]
    assert [(span.kind, span.base) for span in spans] == expected_kinds
    masked_text = mask_live_secrets(docs, "source", "doc_id").first().text
    assert masked_text == "[VENDOR] db://me:[URL_PASSWORD]@host secret=[ASSIGN]"


def test_masks_opaque_tokens_unless_shared_by_many_owners(frame):
    private_token = LEAKED + TUTORIAL
    shared_token = TUTORIAL + LEAKED
    benign_text = "src/main/java/AbstractWidgetFactory2Impl_test " + "Z" * 40
    files_df = frame(
        FILE_SCHEMA,
        (0, "a", "app", f"use {private_token} or {shared_token} in {benign_text}"),
        *((n, owner, "app", shared_token) for n, owner in enumerate("bc", start=1)),
    )
    spans = (
        find_secrets(files_df, "owner", "repository").filter("doc_id = 0").first().spans
    )
    assert [(x.kind, x.verdict) for x in spans] == [
        ("opaque", "live"),
        ("opaque", "example"),
    ]
    masked_row = (
        mask_live_secrets(files_df, "owner", "repository").filter("doc_id = 0").first()
    )
    assert masked_row.text == f"use [OPAQUE] or {shared_token} in {benign_text}"


def test_finds_and_masks_secrets_in_edge_case_rows(spark):
    docs = create_edge_case_documents(spark, f"token={LEAKED}")
    secrets_df = find_secrets(docs, "source", "doc_id")
    repository_counts = [[]] * 3 + [[3]] * 4
    assert to_multiset(secrets_df, "doc_id", "spans.n_repositories") == to_multiset(
        zip([1, 2, 3, 4, 4, None, 6], repository_counts)
    )
    masked_df = mask_live_secrets(docs, "source", "doc_id")
    assert masked_df.columns == docs.columns
    assert to_multiset(masked_df, "doc_id", "text") == to_multiset(
        row[:2] for row in create_edge_case_rows("token=[ASSIGN]")
    )
    for operator in (find_secrets, mask_live_secrets):
        assert operator(docs.limit(0), "source", "doc_id").count() == 0
