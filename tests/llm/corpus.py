"""Small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from importlib.resources import files
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martwright.session import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their own intermediate and result columns.
CONFLICTING_COLUMNS = (
    "spans score count node root row row_key size target copies ids tally matches hits kept"
    " stratum vector group digest capture held_out hash a.b"
).split()

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def create_documents(
    spark: SparkSession, texts: Iterable[str | None], source: str = "web"
) -> DataFrame:
    """Create a document DataFrame from ``texts``, with IDs starting at 0."""
    rows = [
        (doc_id, text, "en", source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_local_dataframe(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which operators must neither read nor fail on."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def create_edge_case_rows(suffix: str = "") -> list[tuple]:
    """Return rows covering nulls in every column, blank texts, a duplicate and a very long text.

    Every non-blank text ends in ``suffix``.
    """
    duplicate_row = (4, f"{generate_text(4, 30)} {suffix}", "en", "web", 1)
    return [
        (1, None, None, None, None),
        (2, "", "en", "web", 0),
        (3, " \t\n", "en", None, 3),
        duplicate_row,
        duplicate_row,
        (None, f"{generate_text(5, 30)} {suffix}", None, "web", 1),
        (6, f"{'x' * 100_000} {generate_text(6, 250_000)} {suffix}", "en", "web", 1),
    ]


def create_edge_case_documents(spark: SparkSession, suffix: str = "") -> DataFrame:
    """Create a DataFrame from `create_edge_case_rows`, with conflicting columns added."""
    return with_conflicting_columns(
        create_local_dataframe(spark, create_edge_case_rows(suffix), DOCUMENT_SCHEMA)
    )


def read_reference_sql(name: str) -> str:
    """Read the named DuckDB reference query packaged with the operators."""
    return (files("martwright.llm") / "sql" / f"{name}.sql").read_text()


def edit_distance(source, target, anywhere: bool = False) -> int:
    """Return the Levenshtein distance from ``source`` to ``target``.

    If ``anywhere`` is true, return the minimum distance to any substring of ``target``.
    """
    row = [0 if anywhere else n for n in range(len(target) + 1)]
    for i, source_token in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_token in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_token != target_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if anywhere else row[-1]
