"""Features of each leaf block for the extraction model: its text, ancestors and position.

Positions are relative to two reference elements. The *core* is the element that directly contains
the most non-link text outside boilerplate (marked ``furniture``). The *section* is the smallest
element that contains both the core and the headline.
"""

from __future__ import annotations

from collections import Counter
from itertools import accumulate
from typing import NamedTuple

from martwright.llm.crf import Position
from martwright.llm.html_blocks import CONTENT_TAGS, HEADINGS, Block, Element, Page

# Tags for body text, as opposed to layout containers.
_TEXT_TAGS = HEADINGS | set(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)


class _Ancestry(NamedTuple):
    tags: frozenset[str]
    in_furniture: bool
    in_content: bool
    container: Element
    depth: int


class Layout:
    """Locates a page's core, section and headline, and derives block features from them."""

    def __init__(self, page: Page):
        self._blocks = page.blocks
        self._unlinked = [
            0,
            *accumulate(max(len(x.text) - x.link_chars, 0) for x in page.blocks),
        ]
        self._headlines = [0, *accumulate(x.element.tag == "h1" for x in page.blocks)]
        root = page.elements[0]
        self._ancestry = {root: _Ancestry(frozenset(), False, False, root, 0)}
        for element in page.elements[1:]:
            self._ancestry[element] = self._inherit(
                element, self._ancestry[element.parent]
            )
        self.has_landmark = any(map(self.in_landmark, page.blocks))
        self._marks_content = any(
            x.in_content and not x.in_furniture for x in self._ancestry.values()
        )
        self._core = self._section = self._find_core(root)
        self._headline = self._find_headline()
        while self._headline is not None and not _contains_block(
            self._section, self._headline
        ):
            self._section = self._section.parent

    def in_landmark(self, block: Block) -> bool:
        """Return whether a block is inside ``article`` or ``main`` and outside boilerplate."""
        ancestry = self._ancestry[block.element]
        return not ancestry.in_furniture and not CONTENT_TAGS.isdisjoint(ancestry.tags)

    def positions(self) -> list[Position]:
        """Return the CRF input sequence, with one position per block."""
        return [
            Position(self._features(i), self._edge(i)) for i in range(len(self._blocks))
        ]

    def _inherit(self, element: Element, parent_ancestry: _Ancestry) -> _Ancestry:
        mark, tags = element.mark, parent_ancestry.tags
        if mark == "furniture" and self._wraps_headline(element, parent_ancestry):
            mark = ""
        elif element.tag not in tags:
            tags = tags | {element.tag}
        is_text = element.tag in _TEXT_TAGS
        return _Ancestry(
            tags,
            parent_ancestry.in_furniture or mark == "furniture",
            parent_ancestry.in_content or mark == "content",
            parent_ancestry.container if is_text else element,
            parent_ancestry.depth + (not is_text),
        )

    def _wraps_headline(self, element: Element, parent_ancestry: _Ancestry) -> bool:
        """Detect article headers and wrappers like ``with-sidebar``, which aren't boilerplate."""
        if self._headlines[element.last] == self._headlines[element.first]:
            return False
        unlinked_chars = self._unlinked[element.last] - self._unlinked[element.first]
        return parent_ancestry.in_content or 2 * unlinked_chars > self._unlinked[-1]

    def _find_core(self, root: Element) -> Element:
        scores, h1_containers = Counter({root: 0}), set()
        for index, block in enumerate(self._blocks):
            ancestry = self._ancestry[block.element]
            if (
                self.in_landmark(block)
                if self.has_landmark
                else not ancestry.in_furniture
            ):
                unlinked_chars = self._unlinked[index + 1] - self._unlinked[index]
                scores[ancestry.container] += unlinked_chars
                scores[self._ancestry[ancestry.container.parent or root].container] += (
                    unlinked_chars / 2
                )
                if block.element.tag == "h1":
                    h1_containers.add(ancestry.container)
        return max(
            scores,
            key=lambda element: scores[element]
            * (3 if element in h1_containers else 1),
        )

    def _find_headline(self) -> int | None:
        """Return the index of the first ``h1`` in the core, or else of the last one before it."""
        h1_indices = [
            index
            for index, block in enumerate(self._blocks[: self._core.last])
            if block.element.tag == "h1"
            and not self._ancestry[block.element].in_furniture
        ]
        in_core = [index for index in h1_indices if index >= self._core.first]
        return in_core[0] if in_core else max(h1_indices, default=None)

    def _place(self, index: int) -> str:
        if _contains_block(self._core, index):
            depth = self._ancestry[self._blocks[index].element].depth
            return f"core+{min(depth - self._ancestry[self._core].depth, 3)}"
        side = "before" if index < self._core.first else "after"
        return f"section-{side}" if _contains_block(self._section, index) else side

    def _features(self, index: int) -> list[str]:
        block = self._blocks[index]
        ancestry = self._ancestry[block.element]
        tag = block.element.tag
        region = self._place(index)
        if ancestry.in_furniture:
            return ["furniture", f"furniture {region}"]
        size_bucket = min((block.text.count(" ") + 1).bit_length(), 7)
        link_density_bucket = min(-(-4 * block.link_chars // len(block.text)), 4)
        in_content = ancestry.in_content if self._marks_content else None
        in_landmark = self.in_landmark(block) if self.has_landmark else None
        after_headline = None if self._headline is None else index >= self._headline
        core_chars = self._unlinked[self._core.last] - self._unlinked[self._core.first]
        page_flags = (
            after_headline is not None,
            self._section is self._core,
            2 * core_chars > self._unlinked[-1],
        )
        return [
            *(f"under {name}" for name in sorted(ancestry.tags)),
            f"content {in_content}",
            f"landmark {in_landmark}",
            f"landmark {in_landmark} {tag}",
            f"landmark {in_landmark} content {in_content} {region}",
            f"place {region}",
            f"place {region} {tag}",
            f"place {region} in {ancestry.container.tag}",
            f"place {region} {page_flags}",
            f"headed {after_headline}",
            f"size {size_bucket}",
            f"size {size_bucket} {tag}",
            f"links {link_density_bucket}",
            f"links {link_density_bucket} {tag}",
            f"sentence {block.text[-1] in '.!?。'}",
            f"copyright {'©' in block.text}",
        ]

    def _edge(self, index: int) -> str:
        if index == 0:
            return "start"
        pair = self._blocks[index - 1 : index + 1]
        previous, current = (self._ancestry[block.element].container for block in pair)
        if previous is current:
            return "same container"
        if previous.parent is current.parent:
            return "sibling"
        return (
            "nested"
            if previous.parent is current or current.parent is previous
            else "far"
        )


def _contains_block(element: Element, index: int) -> bool:
    return element.first <= index < element.last
