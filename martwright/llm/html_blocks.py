"""Parse an HTML page into leaf blocks: the runs of text between block-level tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

LABEL_ATTRIBUTE = "data-main-text"


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Block-level elements, void elements (no end tag), and elements not rendered as ordinary text.
HEADINGS = _name_set("h1 h2 h3 h4 h5 h6")
BLOCK_TAGS = HEADINGS | _name_set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary"
    " table tbody td tfoot th thead tr ul"
)
VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
NON_TEXT_TAGS = _name_set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg"
    " template textarea title video"
)

# Tags and class/id/role keywords that indicate boilerplate or main content.
BOILERPLATE_TAGS = _name_set("aside dialog footer form header menu nav")
CONTENT_TAGS = _name_set("article main")
BOILERPLATE_WORDS = _name_set(
    "ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies copyright crumbs dialog discussion"
    " disqus foot footer gdpr header legal login masthead menu modal nav navbar navigation"
    " newsletter notice pager pagination popup promo recommended related replies reply respond"
    " search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar"
    " trending widget"
)
CONTENT_WORDS = _name_set("article body content entry main post prose story text")

# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": _name_set("li"),
    "dt": _name_set("dt dd"),
    "dd": _name_set("dt dd"),
    "td": _name_set("td th"),
    "th": _name_set("td th"),
    "tr": _name_set("td th tr"),
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*+")
_OPEN_MARKUP = re.compile(r"<[a-zA-Z/!?]")


@dataclass(eq=False)
class Element:
    """An HTML element spanning the blocks from index ``first`` to ``last`` (exclusive).

    ``mark`` is ``furniture`` (boilerplate), ``content`` or empty, based on the tag, class, id and
    role. ``label`` is the value of the nearest `LABEL_ATTRIBUTE` and is only used for training.
    """

    tag: str
    parent: Element | None
    mark: str = ""
    hidden: bool = False
    label: bool = False
    first: int = 0
    last: int = 0


@dataclass
class Block:
    """Whitespace-normalized text, its enclosing element, and its link character count."""

    text: str
    element: Element
    link_chars: int


@dataclass
class Page:
    """A page's blocks and their enclosing elements, with parents listed before children."""

    blocks: list[Block]
    elements: list[Element]


def parse_page(html: str) -> Page:
    """Parse any string as HTML, ignoring unmatched end tags and truncated markup."""
    parser = _BlockParser()
    # Truncate long numeric character references, since Python refuses to parse integers with
    # thousands of digits. Eight digits are already outside the Unicode range.
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#0\1", html))
    parser.close()
    return parser.page


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.page = Page([], [Element("body", None)])
        self._open = [self.page.elements[0]]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._in_link = False
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        attr_map = {name: value or "" for name, value in attrs}
        hides_text = tag in NON_TEXT_TAGS or (
            tag not in ("html", "body") and _is_hidden(attr_map)
        )
        if tag in BLOCK_TAGS:
            self._end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while self._open[-1].tag == "p" or self._open[-1].tag in tags_to_close:
                self._pop()
        elif not hides_text and not self._open_tags[tag]:
            return
        parent = self._open[-1]
        label = (
            attr_map[LABEL_ATTRIBUTE] == "true"
            if LABEL_ATTRIBUTE in attr_map
            else parent.label
        )
        hidden = hides_text or parent.hidden
        element = Element(
            tag,
            parent,
            _classify_element(tag, attr_map),
            hidden,
            label,
            len(self.page.blocks),
        )
        self.page.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a" or tag in BLOCK_TAGS:
            self._in_link = False
        if tag in BLOCK_TAGS:
            self._end_block()
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip from ``<![`` to the next ``>`` as browsers do; the base class can fail here."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        if _OPEN_MARKUP.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()
        while self._open:
            self._pop()

    def _pop(self) -> str:
        element = self._open.pop()
        element.last = len(self.page.blocks)
        self._open_tags[element.tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            visible_parent = next(
                element for element in reversed(self._open) if not element.hidden
            )
            self.page.blocks.append(Block(text, visible_parent, self._link_chars))
        self._pieces, self._link_chars = [], 0


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or (
        "style" in attrs and bool(_HIDDEN_STYLE.search(attrs["style"]))
    )


def _classify_element(tag: str, attrs: dict[str, str]) -> str:
    attr_text = (
        " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
        if attrs
        else ""
    )
    words = {word.lower() for word in _NAME_WORD.findall(attr_text)}
    if tag in BOILERPLATE_TAGS or words & BOILERPLATE_WORDS:
        return "furniture"
    return "content" if tag in CONTENT_TAGS or words & CONTENT_WORDS else ""
