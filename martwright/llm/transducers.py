"""Deobfuscate identifiers while tracking character offsets into the source text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

Edit = tuple[int, int, str]
Transducer = Callable[[str], Iterable[Edit]]

# Maps Cyrillic and Greek letters and other symbols to the ASCII characters they resemble.
HOMOGLYPHS = {
    **dict(zip("аеорсухіјѕԁһԛԝАВЕКМНОРСТХІЈЅ", "aeopcyxijsdhqwABEKMHOPCTXIJS")),
    **dict(zip("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX")),
    **dict(zip("ıɡ‐‑‒–−。｡", "ig-----..")),
}

# The names of the digits 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
AT_NAMES = ("at", "arroba", "arobase")
DOT_NAMES = ("dot", "punkt", "punto", "point")

_DIGITS = {
    name: str(n) for names in DIGIT_NAMES for n, name in enumerate(names.split())
}
_NUMBER_WORDS = _DIGITS | {"oh": "0", "plus": "+", "dash": "-"}
_AT = "|".join(AT_NAMES)
_DOT = "|".join(DOT_NAMES)

_UNUSUAL_CHAR = re.compile(r"[^\x00-\x7f\xc0-\xff]")
_NUMBER_WORD = re.compile(rf"\b(?:{'|'.join(_NUMBER_WORDS)})\b")
_NUMBER_FOLLOWS = re.compile(rf"\x20(?=[0-9]|{_NUMBER_WORD.pattern})")
_DIGIT_LOOKALIKE = re.compile(r"[0-9][0-9OolI]*+(?P<other_letter>[^\W_])?")
_LOOKALIKE_DIGITS = str.maketrans("OolI", "0011")
_BRACKETED = re.compile(
    rf"[\[({{<_]\x20?(?:({_AT}|@)|{_DOT}|\.)\x20?[\])}}>_]\x20{{0,3}}"
)
_SPACED_DOT = re.compile(rf"\x20(?:{_DOT}|\.)\x20(?=[a-z0-9])")
_SPACED_AT = re.compile(rf"\x20({_AT}|@)\x20(?=[a-z0-9])")
_SPELLED_DOMAIN = re.compile(
    rf"[a-z0-9.-]{{1,63}}(?:\x20(?:{_DOT})\x20[a-z0-9-]{{1,63}}){{0,6}}"
    rf"(?:\x20dot\x20[a-z]{{2,24}}\b|\x20(?:{_DOT})\x20(?:com|org|net|de|fr|es)\b"
    rf"|\x20{{0,3}}{_BRACKETED.pattern})"
)


class _Change(NamedTuple):
    new_start: int
    new_end: int
    old_start: int
    old_end: int


class RewrittenText:
    """Text rewritten by a chain of transducers, with an offset mapping back to its source.

    A transducer reads a text and yields ``(start, end, replacement)`` from left to right. Only
    these edits are stored, so the cost of the alignment doesn't grow with the text length.
    """

    def __init__(self, source: str, transducers: Iterable[Transducer]):
        self.text = source
        self._passes: list[list[_Change]] = []
        for transducer in transducers:
            self._apply(transducer(self.text))

    def _apply(self, edits: Iterable[Edit]) -> None:
        parts, changes, read_pos, write_pos = [], [], 0, 0
        for start, end, replacement in edits:
            start = max(start, read_pos)
            write_pos += start - read_pos
            changes.append(_Change(write_pos, write_pos + len(replacement), start, end))
            parts += [self.text[read_pos:start], replacement]
            read_pos = end
            write_pos = write_pos + len(replacement)
        if changes:
            self.text = "".join([*parts, self.text[read_pos:]])
            self._passes.append(changes)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map ``text[start:end]``, which must be non-empty, back to its span in the source."""
        for changes in reversed(self._passes):
            start = _source_span(changes, start)[0]
            end = _source_span(changes, end - 1)[1]
        return start, end


def _source_span(changes: list[_Change], position: int) -> tuple[int, int]:
    n_preceding = bisect_right(changes, position, key=lambda change: change.new_start)
    if n_preceding:
        change = changes[n_preceding - 1]
        if position < change.new_end:
            return change.old_start, change.old_end
        position += change.old_end - change.new_end
    return position, position + 1


def _lower_preserving_length(text: str) -> str:
    """Lowercase text, preserving length. Only the dotted capital I would become two characters."""
    return text.replace("İ", "i").lower()


def homoglyphs(text: str) -> Iterator[Edit]:
    """Fold homoglyphs, wide or styled forms and digits to ASCII; drop invisible characters."""
    for match in _UNUSUAL_CHAR.finditer(text):
        char = match[0]
        category = unicodedata.category(char)
        if category in ("Cf", "Mn", "Me"):
            replacement = ""
        elif category == "Nd":
            replacement = str(unicodedata.digit(char))
        else:
            replacement = HOMOGLYPHS.get(char) or unicodedata.normalize("NFKC", char)
        if replacement.isascii():
            yield *match.span(), replacement


def spelled_digits(text: str) -> Iterator[Edit]:
    """Convert spelled-out digits and signs, e.g. ``plus four nine`` to ``+49``."""
    lowered = _lower_preserving_length(text)
    for match in _NUMBER_WORD.finditer(lowered):
        separator = _NUMBER_FOLLOWS.match(lowered, match.end())
        yield match.start(), (separator or match).end(), _NUMBER_WORDS[match[0]]


def lettered_digits(text: str) -> Iterator[Edit]:
    """Convert look-alike letters in numbers to digits, e.g. ``4O1l`` to ``4011``."""
    for match in _DIGIT_LOOKALIKE.finditer(text):
        if not match["other_letter"] and not match[0].isdigit():
            yield *match.span(), match[0].translate(_LOOKALIKE_DIGITS)


def spaced_ats(text: str) -> Iterator[Edit]:
    """Replace a standalone ``at`` with ``@``, unless it could be the ordinary word.

    The word is replaced when it is uppercase or precedes a domain whose dot is also obfuscated,
    so ``see it at example.com`` is left unchanged.
    """
    lowered = _lower_preserving_length(text)
    for match in _SPACED_AT.finditer(lowered):
        has_normal_case = text[match.start(1) : match.end(1)][1:].islower()
        if not has_normal_case or _SPELLED_DOMAIN.match(lowered, match.end()):
            yield *match.span(), "@"


def bracketed_signs(text: str) -> Iterator[Edit]:
    """Replace forms like ``[at]`` and ``(dot)``, and surrounding spaces, with ``@`` or ``.``."""
    for match in _BRACKETED.finditer(_lower_preserving_length(text)):
        prefix = text[max(match.start() - 3, 0) : match.start()]
        n_spaces = len(prefix) - len(prefix.rstrip(" "))
        yield match.start() - n_spaces, match.end(), "@" if match[1] else "."


def spaced_dots(text: str) -> Iterator[Edit]:
    """Replace a standalone ``dot`` with ``.``."""
    for match in _SPACED_DOT.finditer(_lower_preserving_length(text)):
        yield *match.span(), "."


DEOBFUSCATION_STEPS = (
    homoglyphs,
    spelled_digits,
    lettered_digits,
    spaced_ats,
    bracketed_signs,
    spaced_dots,
)
