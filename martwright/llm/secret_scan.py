"""Detect credentials and distinguish leaked secrets from examples by their owner count.

A key from a tutorial appears under many unrelated owners, while a real one appears under a single
owner, in any number of repositories. Each candidate is therefore hashed and classified using its
distinct repository and owner counts across the corpus. Only hashes are shuffled or stored.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    inline,
    make_valid_utf8,
    md5,
    size,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from martwright.llm.batches import column, chunked_udf, as_utf8_text
from martwright.llm.spans import mask_column
from martwright.operators.joins import lookup_join
from martwright.session import materialize

BASE_KINDS = ("assign", "access", "hex")

# Credential regexes by kind. The first group captures the span and the last captures the secret.
PATTERNS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    r"([A-Za-z0-9+/_.=-]+))",
    "access": r"(AKIA[A-Z0-9]+)",
    "hex": r"([0-9a-f]{16,})",
    "vendor": r"\b((?:gh[pousr]_|github_pat_|glpat-|xox[abpr]-|[sr]k_live_|AIza)[\w-]{16,})",
    "jwt": r"(?:^|[^\w-])(eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,})",
    "bearer": r"Bearer\x20([\w.~+/-]{20,}=*)",
    "url_password": r"://[\w.%-]+:([^\s:/@]{6,})@",
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]{40,})-----END",
    "opaque": r"([A-Za-z0-9+/_-]{32,}={0,2})",
}
MIN_LENGTHS = {"assign": 12, "access": 18}

EXAMPLE_OWNER_THRESHOLD = 3
MIN_ENTROPY_BITS = 2.5

# Random alphanumeric strings switch between uppercase, lowercase and digits at 60% of positions.
MIN_CLASS_TRANSITION_RATE = 0.4

_CHAR_CLASS_RUN = re.compile(r"[A-Z]+|[a-z]+|[0-9]+")
_PLACEHOLDER = re.compile(
    r"example|sample|dummy|change_?me|placeholder|your[_-]|redacted|x{6}|0123456789|abcdefgh",
    re.I,
)
_CANDIDATES_SCHEMA = (
    "array<struct<start: long, rank: int, end: long, kind: string, secret_start: long,"
    " secret_hash: string, live_looking: boolean>>"
)


class _Candidate(NamedTuple):
    start: int
    rank: int
    end: int
    kind: str
    secret_start: int
    secret_hash: str
    live_looking: bool


class _Columns(NamedTuple):
    doc_id: str
    owner: str
    repository: str
    text: str

    def row_key(self) -> Column:
        """Build a key that distinguishes rows by id and text, even with nulls or duplicate ids."""
        key_fields = struct(
            column(self.doc_id).alias("id"),
            xxhash64(as_utf8_text(self.text)).alias("text"),
        )
        return unhex(md5(to_json(key_fields))).alias("row_key")


def find_secrets(
    docs: DataFrame,
    owner_column: str,
    repository_column: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    example_owner_threshold: int = EXAMPLE_OWNER_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id`` and candidate ``spans``, sorted by start and kind, for each input row.

    An assignment's span includes the variable name; the secret runs from ``secret_start`` to the
    end. Each span also has ``secret_hash`` (SHA-256), ``n_repositories``, ``n_owners`` and a
    ``verdict``: ``example`` if the secret has at least ``example_owner_threshold`` owners, else
    ``live`` if it looks random, else ``placeholder``. A long random string not covered by any
    other kind is reported as ``opaque``.

    Null or empty texts have no spans, and long texts are never truncated. Null counts as a distinct
    owner or repository. Rows with null or duplicate ids each get their own spans, and duplicates
    don't inflate the counts. Other columns are ignored, and empty input gives empty output.
    """
    scanned = _scan(
        docs, _Columns(id_column, owner_column, repository_column, text_column)
    )
    spans = _classify_spans(scanned, example_owner_threshold)
    joined = lookup_join(
        scanned.select("row_key", "doc_id"), spans, ["row_key"], "left"
    )
    return joined.select("doc_id", coalesce("spans", array()).alias("spans"))


def mask_live_secrets(
    docs: DataFrame,
    owner_column: str,
    repository_column: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    example_owner_threshold: int = EXAMPLE_OWNER_THRESHOLD,
) -> DataFrame:
    """Replace each secret that `find_secrets` classifies as live with ``[KIND]``.

    All rows and columns are preserved. Examples, placeholders, variable names in assignments and
    null texts are left unchanged.
    """
    columns = _Columns(id_column, owner_column, repository_column, text_column)
    live_spans = transform(
        F.filter("spans", lambda span: span["verdict"] == "live"),
        lambda span: span.withField("start", span["secret_start"]),
    )
    secrets = _classify_spans(_scan(docs, columns), example_owner_threshold).withColumn(
        "spans", live_spans
    )
    rows = docs.select(columns.row_key(), struct("*").alias("row"))
    rows = lookup_join(rows, secrets.filter(size("spans") > 0), ["row_key"], "left")
    values = {name: col("row")[name] for name in docs.columns}
    values[text_column] = mask_column(
        make_valid_utf8(values[text_column]), col("spans")
    )
    return rows.select(*(value.alias(name) for name, value in values.items()))


def count_repositories_and_owners(occurrences: DataFrame) -> DataFrame:
    """Compute ``n_repositories`` and ``n_owners`` for each ``secret_hash``.

    Repository names are scoped to their ``owner``. All three aggregations combine map-side, so a
    secret that appears in every repository doesn't become a hot key.
    """
    repositories = occurrences.select("secret_hash", "owner", "repository").distinct()
    owners = repositories.groupBy("secret_hash", "owner").count()
    return owners.groupBy("secret_hash").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )


def _scan(docs: DataFrame, columns: _Columns) -> DataFrame:
    scanned = docs.select(
        columns.row_key(),
        column(columns.doc_id).alias("doc_id"),
        column(columns.owner).alias("owner"),
        column(columns.repository).alias("repository"),
        chunked_udf(_candidates, _CANDIDATES_SCHEMA)(as_utf8_text(columns.text)).alias(
            "candidates"
        ),
    )
    return materialize(scanned, "secret-candidates")


def _classify_spans(scanned: DataFrame, example_owner_threshold: int) -> DataFrame:
    occurrences = scanned.select("row_key", "owner", "repository", inline("candidates"))
    distinct_spans = occurrences.drop("owner", "repository").distinct()
    verdict = (
        when(col("n_owners") >= example_owner_threshold, "example")
        .when(col("live_looking"), "live")
        .otherwise("placeholder")
    )
    span = struct(
        *("start", "rank", "end", "kind", "secret_start", "secret_hash"),
        *("n_repositories", "n_owners"),
        col("kind").isin(*BASE_KINDS).alias("base"),
        verdict.alias("verdict"),
    )
    sorted_spans = transform(
        array_sort(collect_list(span)), lambda x: x.dropFields("rank")
    )
    with_counts = lookup_join(
        distinct_spans, count_repositories_and_owners(occurrences), ["secret_hash"]
    )
    return with_counts.groupBy("row_key").agg(sorted_spans.alias("spans"))


def _candidates(texts: pa.Array) -> list[list[_Candidate]]:
    """Find candidate secrets, prefiltering with Arrow so Python only searches matching texts."""
    candidates: list[list[_Candidate]] = [[] for _ in range(len(texts))]
    for kind, pattern in PATTERNS.items():
        has_match = pc.match_substring_regex(texts, pattern).to_numpy(
            zero_copy_only=False
        )
        for row in np.flatnonzero(has_match).tolist():
            matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
            if kind == "opaque":
                matches = _filter_opaque_matches(matches, candidates[row])
            min_length = MIN_LENGTHS.get(kind, 0)
            candidates[row] += [
                _build_candidate(kind, x)
                for x in matches
                if len(x.groups()[-1]) >= min_length
            ]
    return candidates


def _build_candidate(kind: str, match: re.Match) -> _Candidate:
    (start, end), secret = match.span(1), match.groups()[-1]
    rank = list(PATTERNS).index(kind)
    digest = hashlib.sha256(secret.encode()).hexdigest()
    return _Candidate(
        start,
        rank,
        end,
        kind,
        end - len(secret),
        digest,
        _looks_like_real_secret(secret),
    )


def _filter_opaque_matches(
    matches: Iterable[re.Match], known_spans: list[_Candidate]
) -> Iterator[re.Match]:
    """Filter out matches that overlap a known span or look like words, paths or numbers."""
    covered = np.zeros(max((span.end for span in known_spans), default=0), bool)
    for span in known_spans:
        covered[span.start : span.end] = True
    for match in matches:
        value = match[1]
        has_all_classes = value.lower() != value != value.upper() and any(
            map(str.isdigit, value)
        )
        high_transition_rate = len(
            _CHAR_CLASS_RUN.findall(value)
        ) > MIN_CLASS_TRANSITION_RATE * len(value)
        if (
            has_all_classes
            and high_transition_rate
            and not covered[match.start() : match.end()].any()
        ):
            yield match


def _looks_like_real_secret(secret: str) -> bool:
    probabilities = [count / len(secret) for count in Counter(secret).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= MIN_ENTROPY_BITS and not _PLACEHOLDER.search(secret)
