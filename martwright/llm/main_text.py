"""Extract the main text of web pages using a conditional random field over their leaf blocks.

The model is trained on a bounded sample. Extraction runs in a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import cycle, islice
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, xxhash64

from martwright.llm.batches import column, text_udf, as_utf8_text
from martwright.llm.block_features import Layout
from martwright.llm.crf import ChainCrf, train_crf
from martwright.llm.html_blocks import Page, parse_page
from martwright.llm.page_layouts import STYLES, PageGenerator

MAX_TRAINING_PAGES = 100
SYNTHETIC_LAYOUTS = 600

_FILLER = [" ".join(["word"] * count) + "." for count in (1, 4, 12, 30, 80)]


def extract_main_text(
    pages: DataFrame,
    model: ChainCrf,
    html_column: str = "html",
    keep: Iterable[str] = ("page_id", "url"),
) -> DataFrame:
    """Return one row per input row with the ``keep`` columns, ``text`` and its length ``n_chars``.

    ``text`` contains the blocks the model labels as main text, joined by single spaces in page
    order, with character references decoded and whitespace collapsed.

    A page that is null, empty or has no main text yields an empty string. Pages are parsed in full
    regardless of length, nesting depth or malformed markup. Null and duplicate ids pass through,
    other columns are ignored, and empty input produces empty output.
    """
    passthrough_columns = [
        column(name) for name in keep if name.lower() not in ("text", "n_chars")
    ]
    text = text_udf(lambda html: extract_page_text(html, model), "string")(
        as_utf8_text(html_column)
    )
    extracted = pages.select(*passthrough_columns, text.alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(html: str, model: ChainCrf) -> str:
    """Extract the main text of a single page."""
    page = parse_page(html)
    labels = model.decode(Layout(page).positions())
    return " ".join(
        block.text for block, is_main_text in zip(page.blocks, labels) if is_main_text
    )


def train_on_labelled_pages(
    pages: DataFrame,
    html_column: str = "html",
    max_pages: int = 10 * MAX_TRAINING_PAGES,
) -> ChainCrf:
    """Train on up to ``max_pages`` labelled pages. ``data-main-text="true"`` marks an element as
    main text, and ``data-main-text="false"`` excludes an element nested within it."""
    return _fit(
        [
            _parse_labelled_page(html)
            for html in _sample_pages(pages, html_column, max_pages)
        ]
    )


def train_on_landmarks(
    pages: DataFrame,
    html_column: str = "html",
    max_pages: int = MAX_TRAINING_PAGES,
    n_synthetic_layouts: int = SYNTHETIC_LAYOUTS,
    seed: int = 0,
) -> ChainCrf:
    """Train without manual labels; see `page_layouts`.

    Samples up to ``max_pages`` pages and labels those with ``article`` or ``main`` using these
    tags. Their articles, or filler text if there are none, are also embedded in
    ``n_synthetic_layouts`` generated pages.
    """
    examples, articles = [], []
    for page in map(parse_page, _sample_pages(pages, html_column, max_pages)):
        layout = Layout(page)
        if layout.has_landmark:
            examples.append(
                (page, [layout.in_landmark(block) for block in page.blocks])
            )
            articles.append(
                [block.text for block in page.blocks if layout.in_landmark(block)]
            )
    rng = Random(seed)
    for style in islice(cycle(STYLES), n_synthetic_layouts):
        generator = PageGenerator(rng.choice(articles or [_FILLER]), style, rng)
        examples.append(_parse_labelled_page(generator.page()))
    return _fit(examples)


def _sample_pages(pages: DataFrame, html_column: str, sample_size: int) -> list[str]:
    """Sample the distinct pages with the smallest hashes. Only hashes are sorted to select them."""
    hashed = pages.select(as_utf8_text(html_column).alias("html")).withColumn(
        "hash", xxhash64("html")
    )
    smallest_hashes = (
        hashed.select("hash").distinct().orderBy("hash").limit(sample_size)
    )
    max_hash = smallest_hashes.select(F.max("hash")).first()[0]
    sampled = hashed.filter(col("hash") <= lit(max_hash)).dropDuplicates(["hash"])
    return sorted(row.html for row in sampled.collect())


def _parse_labelled_page(html: str) -> tuple[Page, list[bool]]:
    page = parse_page(html)
    return page, [block.element.label for block in page.blocks]


def _fit(examples: list[tuple[Page, list[bool]]]) -> ChainCrf:
    sequences = [Layout(page).positions() for page, _ in examples]
    return train_crf(sequences, [labels for _, labels in examples])
