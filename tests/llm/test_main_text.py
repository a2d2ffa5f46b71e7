"""Tests for main text extraction. The pages and their reader comments are synthetic."""

import html
import re
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.crf import ChainCrf, Position, pair_marginals
from martwright.llm.html_blocks import parse_page
from martwright.llm.main_text import (
    extract_main_text,
    extract_page_text,
    train_on_labelled_pages,
    train_on_landmarks,
)
from martwright.llm.page_layouts import STYLES, PageGenerator
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import to_multiset, data_folder

PAGE_SCHEMA = "page_id long, url string, html string"
FIRST, SECOND, ASIDE = (generate_text(seed, 40) + "." for seed in range(3))
BODY_HTML = f"<h1>Tea &amp; cake</h1><p>{FIRST}</p><h2>More</h2><p>Yes.<p>{SECOND}</p>"
ARTICLE_TEXT = f"Tea & cake {FIRST} More Yes. {SECOND}"
NAV_LINKS_HTML = (
    '<a href="/">Home</a> <a href="/a">About us</a> <a href="/c">Contact</a>'
)


@pytest.fixture(scope="module")
def model(spark) -> ChainCrf:
    return train_on_landmarks(
        spark.read.parquet(f"{data_folder('sf0.001')}/pages.parquet")
    )


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=6)
    transitions = rng.normal(size=(6, 2, 2))
    scores = transitions + np.outer(weights, [0, 1])[:, None]
    path_indices = {
        x: (np.arange(6), (0, *x[:-1]), x) for x in product((0, 1), repeat=6)
    }
    potentials = {
        labels: np.exp(scores[indices].sum())
        for labels, indices in path_indices.items()
    }

    crf = ChainCrf(
        dict(zip("abcdef", weights)), dict(zip("abcdef", transitions.tolist()))
    )
    assert tuple(crf.decode([Position([name], name) for name in "abcdef"])) == max(
        potentials, key=potentials.get
    )
    expected = np.zeros((6, 2, 2))
    for labels, indices in path_indices.items():
        expected[indices] += potentials[labels] / sum(potentials.values())
    assert pair_marginals(scores, list(np.arange(6)[:, None])) == pytest.approx(
        expected
    )


def test_blocks_contain_only_visible_text_with_entities_decoded():
    page = parse_page(
        "<title>no</title><script>x = '</p>no'</script><style>no</style><!-- no -->"
        "<div> a<b>b</b>\n c&nbsp;&lt;&#233;<br>d<span hidden>no<span>no</span>no</span>"
        "<p>e<ul><li>f<li>g</ul></em></p>h<button>no</button><p style='display: none'>no"
    )
    actual = [(block.element.tag, block.text) for block in page.blocks]
    assert actual == [
        ("div", "ab c <é d"),
        ("p", "e"),
        ("li", "f"),
        ("li", "g"),
        ("div", "h"),
    ]


@pytest.mark.parametrize(
    "page",
    [
        f"""<header><h1>Site</h1><p>A motto for all</p></header><nav>{NAV_LINKS_HTML}</nav><main><article>
        {BODY_HTML}<aside>{ASIDE}</aside><form><p>Sign up now.</form><footer>Posted in news</footer></article>
        <section id="comments"><h3>Replies</h3><article><p>{ASIDE * 4}</article></section></main>""",
        f"""<div class="cookieBanner">{ASIDE}</div><div class="wrap has-sidebar"><div id="content">
        {BODY_HTML}<div class="ad-slot"><p>{ASIDE}</div></div><div class="sidebar"><p>{ASIDE}</div></div>
        <div class="comment-list"><p class="comment-text">{ASIDE * 3}</div>""",
        f"""<div class="x1">{NAV_LINKS_HTML}</div><div class="x2"><div class="x3">{BODY_HTML}</div>
        <div class="x4"><div><b>ann</b><p>{ASIDE}</div><div><b>bo</b><p>{ASIDE}</div></div></div>
        <div class="x5">&copy; 2025 Example. All rights reserved.</div>""",
        f"""<table><tr><td>{NAV_LINKS_HTML}<td>{BODY_HTML}<td>Buy now and save<tr><td>&copy; Example</table>""",
        f"""<form id="everything"><div class="menu">{NAV_LINKS_HTML}</div><div>{BODY_HTML}</div></form>""",
        f"""<nav>{NAV_LINKS_HTML}</nav>{BODY_HTML}<footer>{ASIDE}</footer>""",
        BODY_HTML,
    ],
    ids=["tags", "names", "bare", "table", "wrapped", "flat", "alone"],
)
def test_extracts_article_from_unseen_layouts(model, page):
    assert extract_page_text(page, model) == ARTICLE_TEXT


@pytest.mark.parametrize("style", STYLES)
def test_held_out_layouts_meet_f1_threshold(model, style):
    rng, overlap, total = Random(99), 0, 0
    for seed in range(60):
        page = PageGenerator(
            [generate_text(seed * 50 + n, 5 + 3 * n) + "." for n in range(30)],
            style,
            rng,
        ).page()
        expected = to_multiset(
            zip(
                " ".join(
                    x.text for x in parse_page(page).blocks if x.element.label
                ).split()
            )
        )
        actual = to_multiset(
            zip(
                extract_page_text(
                    re.sub(r' data-main-text="\w+"', "", page), model
                ).split()
            )
        )
        overlap = overlap + (expected & actual).total()
        total = total + expected.total() + actual.total()
    assert 2 * overlap / total > 0.93


def test_extracts_exact_article_text_from_held_out_pages(spark, model):
    pages_df = spark.read.parquet(f"{data_folder('sf0.01')}/pages.parquet")
    for page_html, text, n_chars in extract_main_text(
        pages_df, model, keep=["html"]
    ).collect():
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        assert (text, n_chars) == (" ".join(html.unescape(article).split()), len(text))


MARKUP_FRAGMENTS = "<p> </p> <div> </div> <h1> </h1> <article> <nav> <td> <li> <svg> </svg> <a href> </body> <![ <!-- < &# x".split()


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.sampled_from([*MARKUP_FRAGMENTS, " ", "9" * 5000]), max_size=20).map(
        "".join
    )
)
def test_handles_malformed_html(model, page):
    text = extract_page_text(page, model)
    assert text == " ".join(text.split())


def test_returns_text_for_each_edge_case_page(frame):
    nested_html = "<div>" * 20_000 + f"<article>{BODY_HTML}"
    long_html = "<article><h1>Tea</h1>" + f"<p>{FIRST}" * 5000
    rows = [
        (1, None, None),
        (None, "u", ""),
        *[(3, "u", nested_html)] * 2,
        (4, "u", long_html),
        (5, "u", f"<nav>{ASIDE}"),
    ]
    pages_df = with_conflicting_columns(frame(PAGE_SCHEMA, *rows)).selectExpr(
        "*", "1 AS text", "2 AS n_chars"
    )
    expected_texts = [
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        " ".join(["Tea", *[FIRST] * 5000]),
        "",
    ]
    extracted_df = extract_main_text(pages_df, train_on_landmarks(pages_df))
    assert to_multiset(extracted_df) == to_multiset(
        (*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)
    )
    assert (
        extract_main_text(
            pages_df.limit(0), train_on_landmarks(pages_df.limit(0))
        ).count()
        == 0
    )


def test_manual_labels_determine_main_text(frame):
    template = '<article><p>{}</article><aside data-main-text="true"><p>{}</aside>'
    labelled_df = frame(
        PAGE_SCHEMA,
        *(
            (n, None, template.format(generate_text(n, 30), generate_text(-n, 9)))
            for n in range(20)
        ),
    )
    model = train_on_labelled_pages(labelled_df)
    assert extract_page_text(
        f"<article><p>{FIRST}</article><aside><p>{generate_text(0, 9)}", model
    ) == generate_text(0, 9)
