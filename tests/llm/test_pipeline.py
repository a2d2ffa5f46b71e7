"""The insults and the token in these documents are synthetic test data."""

import pytest

import corpus_pipeline
from martwright.session import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    create_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset

BENCHMARK_ITEM = generate_text(77, 30)


@pytest.fixture
def tables(frame, tmp_path):
    """Factory that writes the documents, labels and benchmark tables and returns their folder."""

    def write_tables(rows: list[tuple]) -> str:
        labels = [(n, int(n >= 200)) for n in [*range(100, 140), *range(200, 220)]]
        table_dfs = {
            "documents": with_conflicting_columns(frame(DOCUMENT_SCHEMA, *rows)),
            "labels": frame("doc_id long, toxic int", *labels),
            "benchmark": frame("item_id long, text string", (1, BENCHMARK_ITEM)),
        }
        for name, df in table_dfs.items():
            df.coalesce(2).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables


def test_each_stage_processes_previous_stage_output(spark, tables):
    texts = {n: generate_text(n, 80) for n in range(100, 140)}
    texts |= {n: f"{generate_text(n, 80)} grobber snarfle" for n in range(200, 222)}
    texts |= {
        300: texts[100],
        301: f"{texts[101]} more",
        302: f"{generate_text(302, 50)} {BENCHMARK_ITEM}",
    }
    texts |= {303: f"{generate_text(303, 50)} token=Hn4Wc9PsY1uJe6Ga"}
    folder = tables(
        [
            *create_edge_case_rows(),
            *((n, x, "en", "web", len(x)) for n, x in texts.items()),
        ]
    )

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, removed_ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids, docs = to_multiset(docs, "doc_id"), materialize(
            stage(spark, docs, folder), name
        )
        assert docs.columns == columns
        removed_ids[name] = sorted(
            doc_id for (doc_id,) in input_ids - to_multiset(docs, "doc_id")
        )
    assert removed_ids == {
        "toxicity": list(range(200, 222)),
        "near_duplicates": [2, 3, 4, 300, 301],
        "decontamination": [302],
        "secrets": [],
    }
    masked_text = f"{generate_text(303, 50)} token=[ASSIGN]"
    assert to_multiset(docs.filter("doc_id = 303"), "text", "n_chars") == to_multiset(
        [(masked_text, len(masked_text))]
    )

    mixed_df = corpus_pipeline.mix(spark, docs, folder)
    assert (
        to_multiset(mixed_df, "doc_id").keys()
        == to_multiset(docs.filter("source = 'web'"), "doc_id").keys()
    )
    assert set(to_multiset(mixed_df, "doc_id").values()) == {1, 2}
    assert to_multiset(corpus_pipeline.run(spark, folder)) == to_multiset(mixed_df)


def test_empty_input_produces_empty_mix(spark, tables):
    assert corpus_pipeline.run(spark, tables([])).count() == 0
