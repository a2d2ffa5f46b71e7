"""Standardize names, emails and categories."""

from __future__ import annotations

import re
from collections.abc import Mapping

from martwright.functions.sql import Sql, literal, literals

# Punctuation that marks a word boundary, in addition to whitespace.
WORD_DELIMITERS = r'!?@"^#$&~_,.:;+-*%/|\[](){}<>'

_DELIMITER_CHARS = r"\s" + "".join(f"\\{char}" for char in WORD_DELIMITERS)
_WORD = rf"[^{_DELIMITER_CHARS}]++[{_DELIMITER_CHARS}]*+|[{_DELIMITER_CHARS}]++"
_PLAIN_WORDS = r"\A[A-Za-z0-9' ]*+\z"
_EMAIL = r"\A[^@]*+@[^.]*+\."


def title_case(text: Sql) -> Sql:
    """Trim, and capitalize each word: ``sci-fi (the) o'er`` becomes ``Sci-Fi (The) O'er``.

    Spark's ``initcap`` starts words after spaces only, so it can take just the plain cases.
    """
    words = f"regexp_extract_all(trim({text}), {literal(_WORD)}, 0)"
    capitalize = "word -> concat(upper(substr(word, 1, 1)), lower(substr(word, 2)))"
    return f"""CASE
        WHEN rlike({text}, {literal(_PLAIN_WORDS)}) THEN initcap(trim({text}))
        ELSE array_join(transform({words}, {capitalize}), '')
    END"""


def split_on(text: Sql, separator: str) -> Sql:
    """Split on a literal separator, keeping empty items."""
    return f"split({text}, {literal(re.escape(separator))})"


def looks_like_email(text: Sql) -> Sql:
    """Check for an ``@`` with a dot anywhere after it; false for null."""
    return f"coalesce(rlike({text}, {literal(_EMAIL)}), false)"


def clean_email(text: Sql) -> Sql:
    """Trim and lowercase an email address, or return null if it fails the format check."""
    return f"if({looks_like_email(text)}, lower(trim({text})), NULL)"


def decode(text: Sql, mapping: Mapping[str, str], default: Sql) -> Sql:
    """Look up ``text`` in a static mapping, which is embedded in the plan to avoid a join."""
    map_expr = f"map_from_arrays(array({literals(mapping)}), array({literals(mapping.values())}))"
    return f"coalesce(try_element_at({map_expr}, {text}), {default})"


def fix_spelling(text: Sql, corrections: Mapping[str, str]) -> Sql:
    """Replace known misspellings case-insensitively. Keys of ``corrections`` must be lowercase."""
    return decode(f"lower({text})", corrections, default=text)
