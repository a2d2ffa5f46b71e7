"""Generate labelled pages without manual annotation by rendering known articles in random layouts.

Pages that wrap their article in ``article`` or ``main`` provide their own labels, but a model
trained on them alone would learn only those tags. Their texts are therefore also rendered in
layouts that use class names, generic ``div`` elements or tables, surrounded by typical boilerplate.
"""

from __future__ import annotations

from collections.abc import Sequence
from html import escape
from random import Random

from martwright.llm.html_blocks import LABEL_ATTRIBUTE

STYLES = ("tags", "names", "bare", "table")

_MAIN_TEXT_LABEL = f' {LABEL_ATTRIBUTE}="true"'
_BOILERPLATE_LABEL = f' {LABEL_ATTRIBUTE}="false"'


def _div_to_table_cell(div_html: str) -> str:
    return (
        div_html and f"<td{div_html.removeprefix('<div').removesuffix('</div>')}</td>"
    )


class PageGenerator:
    """Generates a labelled page from ``paragraphs`` in one of the `STYLES`."""

    def __init__(self, paragraphs: Sequence[str], style: str, rng: Random):
        self._paragraphs = paragraphs
        self._style = style
        self._random = rng
        self._words = " ".join(paragraphs).split()

    def page(self) -> str:
        """Generate the page's HTML."""
        top = self._some(
            0.7, self._notice, self._masthead, self._menu, self._advert, self._crumbs
        )
        after_article = self._some(
            0.5, self._share, self._related, self._comments, self._form
        )
        bottom = self._some(0.3, self._advert, self._notice) + self._some(
            0.9, self._footer
        )
        is_nested = self._chance(0.3) and self._style in ("tags", "names")
        article = self._article(after_article if is_nested else "")
        columns = [
            article if is_nested else article + after_article,
            self._some(0.7, self._sidebar),
        ]
        if self._style == "table":
            columns[0] = (
                _div_to_table_cell(article)
                if self._chance(0.6)
                else f"<td>{columns[0]}</td>"
            )
            columns[1:] = [
                f"<td>{columns[1]}</td>",
                _div_to_table_cell(self._some(0.5, self._advert)),
            ]
        self._random.shuffle(columns)
        if self._style == "table":
            rows = [
                f"<td>{top}</td>",
                "".join(columns),
                _div_to_table_cell(self._footer()),
            ]
            return f"<table>{''.join(f'<tr>{row}</tr>' for row in rows)}</table>"
        middle = self._wrapped("".join(map(self._wrapped, columns)))
        if self._style == "tags" and self._chance(0.4):
            middle = f"<main>{middle}</main>"
        return f"<html><body>{self._wrapped(top + middle + bottom)}</body></html>"

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, probability: float, *builders) -> str:
        shuffled = self._random.sample(builders, len(builders))
        return "".join(build() for build in shuffled if self._chance(probability))

    def _several(self, min_count: int, max_count: int, build) -> str:
        return "".join(
            build() for _ in range(self._random.randint(min_count, max_count))
        )

    def _phrase(self, min_words: int, max_words: int) -> str:
        start = self._random.randrange(len(self._words))
        count = self._random.randint(min_words, max_words)
        return escape(
            " ".join(self._words[(start + n) % len(self._words)] for n in range(count))
        )

    def _prose(self) -> str:
        return escape(self._random.choice(self._paragraphs))

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._phrase(1, max_words)}</a> '

    def _links(self, max_words: int) -> str:
        if self._chance(0.3):
            return self._several(2, 7, lambda: self._link(max_words))
        return f"<ul>{self._several(2, 7, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"

    def _wrapped(self, inner_html: str) -> str:
        return f"<div>{inner_html}</div>" if self._chance(0.5) else inner_html

    def _said(self, text: str) -> str:
        return self._random.choice(
            ["<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{}"]
        ).format(text)

    def _part(
        self,
        tag: str,
        class_name: str,
        inner_html: str,
        label: str = _BOILERPLATE_LABEL,
    ) -> str:
        """Build an element with the style's semantic tag or class, if any. Boilerplate may omit it."""
        is_generic = self._style in ("bare", "table") or (
            label == _BOILERPLATE_LABEL and self._chance(0.08)
        )
        if is_generic:
            return f"<div{label}>{inner_html}</div>"
        if self._style == "tags" and tag != "div":
            return f"<{tag}{label}>{inner_html}</{tag}>"
        return f'<div class="{class_name}"{label}>{inner_html}</div>'

    def _notice(self) -> str:
        return self._part(
            "div", "notice", self._said(self._prose() + self._some(0.5, self._link))
        )

    def _masthead(self) -> str:
        site_name = self._random.choice([self._link(), self._phrase(1, 3)])
        tag = self._random.choice(["div", "div", "p", "h1", "h2"])
        tagline = self._said(self._phrase(3, 10)) if self._chance(0.5) else ""
        return self._part("header", "header", f"<{tag}>{site_name}</{tag}>{tagline}")

    def _menu(self) -> str:
        return self._part("nav", "menu", self._links(2))

    def _crumbs(self) -> str:
        return self._part(
            "nav", "breadcrumb", self._several(1, 3, self._link) + self._phrase(1, 4)
        )

    def _advert(self) -> str:
        text = self._random.choice([self._phrase(4, 25), self._link(12), self._prose()])
        return self._part("div", "advert", self._said(text))

    def _share(self) -> str:
        return self._part("div", "share", self._links(1))

    def _heading(self) -> str:
        return "<{0}>{1}</{0}>".format(
            self._random.choice(["h2", "h3", "h4"]), self._phrase(1, 6)
        )

    def _related(self) -> str:
        return self._part(
            "aside", "related", self._some(0.7, self._heading) + self._links(9)
        )

    def _sidebar(self) -> str:
        builders = (
            self._heading,
            lambda: self._links(6),
            lambda: self._said(self._prose()),
        )
        return self._part("aside", "sidebar", self._some(0.8, *builders, self._advert))

    def _comment(self) -> str:
        author = self._said(self._random.choice([self._link(2), self._phrase(1, 4)]))
        text = author + self._several(1, 2, lambda: self._said(self._prose()))
        tag = self._random.choice(
            ["div", "li", "article"] if self._style == "tags" else ["div"]
        )
        return f"<{tag}>{text}</{tag}>"

    def _comments(self) -> str:
        thread = self._some(0.7, self._heading) + self._several(1, 5, self._comment)
        return self._part("div", "comments", thread)

    def _form(self) -> str:
        return (
            f"<form{_BOILERPLATE_LABEL}>{self._said(self._phrase(2, 20))}<input></form>"
        )

    def _footer(self) -> str:
        line = self._said(self._random.choice(["&copy; ", ""]) + self._phrase(3, 30))
        return self._part(
            "footer", "footer", self._some(0.5, lambda: self._links(2)) + line
        )

    def _article(self, trailing_html: str) -> str:
        templates = ["<p>{}</p>"] * 6 + [
            "<div>{}</div>",
            "<div><p>{}</p></div>",
            "{}<br><br>",
        ]
        template = self._random.choice(templates)
        section_tag = self._random.choice(["section", "div"])
        use_rich_markup = self._chance(0.6)

        def build_paragraph() -> str:
            text = self._prose() + " " + self._some(0.15, self._link)
            return template.format(text) + (
                self._insert() if use_rich_markup and self._chance(0.35) else ""
            )

        def build_section() -> str:
            heading = self._some(0.7, self._heading)
            return f"<{section_tag}>{heading}{self._several(1, 4, build_paragraph)}</{section_tag}>"

        if self._chance(0.25 if self._style in ("tags", "names") else 0.05):
            body = self._several(0, 2, build_paragraph) + self._several(
                1, 4, build_section
            )
        else:
            body = self._several(1, 10, build_paragraph)
        body = (
            self._part("div", "text", body, _MAIN_TEXT_LABEL)
            if self._chance(0.3)
            else body
        )
        tag = self._random.choice(["h1"] * 7 + ["h2"])
        title = f"<{tag}>{self._phrase(1, 12)}</{tag}>" if self._chance(0.9) else ""
        title = (
            f"<header>{title}</header>"
            if self._style == "tags" and tag == "h1" and use_rich_markup
            else title
        )
        return self._part(
            self._random.choice(["article", "main"]),
            "post",
            title + body + trailing_html,
            _MAIN_TEXT_LABEL,
        )

    def _insert(self) -> str:
        """Build a non-paragraph element for an article, either main content or boilerplate."""

        def build_row() -> str:
            return (
                f"<tr><td>{self._phrase(1, 4)}</td><td>{self._phrase(1, 8)}</td></tr>"
            )

        builders = [
            self._heading,
            self._heading,
            lambda: f"<ul>{self._several(2, 5, lambda: f'<li>{self._phrase(1, 15)}</li>')}</ul>",
            lambda: f"<ol>{self._several(2, 4, lambda: f'<li>{self._prose()}</li>')}</ol>",
            lambda: f"<dl><dt>{self._phrase(1, 3)}</dt><dd>{self._prose()}</dd></dl>",
            lambda: f"<blockquote>{self._random.choice(['', '<p>'])}{self._prose()}</blockquote>",
            lambda: f"<pre>{self._prose()}</pre>",
            lambda: f"<figure><img><figcaption>{self._phrase(2, 15)}</figcaption></figure>",
            lambda: f"<table>{self._several(1, 3, build_row)}</table>",
            self._advert,
            self._related,
        ]
        return self._random.choice(builders)()
