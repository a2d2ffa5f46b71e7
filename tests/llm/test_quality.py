from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martwright.llm import queries
from martwright.llm.mcd import RobustCovariance, chi_square_quantile
from martwright.llm.quality import score_quality
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    create_edge_case_documents,
    generate_text,
    read_reference_sql,
)
from tests.support import assert_matches_sql, to_multiset, data_folder


def test_chi_square_quantiles_match_published_values():
    quantiles = [
        chi_square_quantile(*case) for case in ((0.95, 1), (0.5, 2), (0.975, 8))
    ]
    assert quantiles == pytest.approx([3.841, 1.386, 17.535], abs=1e-3)


def test_counts_match_reference_sql_with_repetition_and_irregular_whitespace(
    spark, tmp_path
):
    rng, fragments = Random(0), [
        "a ",
        "a ",
        "a b ",
        "é😀#\t",
        "\n",
        "\r\n",
        "\x0b",
        " ",
        "<|\n",
    ]
    texts = [None, "", *("".join(rng.choices(fragments, k=n % 90)) for n in range(300))]
    rows = [
        {"doc_id": n, "text": x, "lang": "en", "source": "s"}
        for n, x in enumerate(texts)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    verdicts_df = queries.quality_verdicts(spark, str(tmp_path)).drop("distance")
    actual = assert_matches_sql(
        verdicts_df, read_reference_sql("text_counts"), str(tmp_path), ["kept"]
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_robust_covariance_tolerates_and_detects_20_percent_outliers(frame):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.8], [0.8, 1]])
    inliers = rng.multivariate_normal([1, 2], covariance, 2400)
    outliers = rng.normal([4, -1], 0.3, (600, 2))
    rows = [("hot", x.tolist(), n >= 2400) for n, x in enumerate([*inliers, *outliers])]
    rows += [("constant", [5.0, 5.0], False)] * 50
    vectors_df = frame("stratum string, vector array<double>, planted boolean", *rows)
    estimator = RobustCovariance(ridge=(0.01, 0.01))
    estimates_df = estimator.fit(vectors_df)

    hot_estimate = estimates_df.filter("stratum = 'hot'").first()
    whitening = np.reshape(hot_estimate.whitening, (2, 2))
    assert hot_estimate.center == pytest.approx([1, 2], abs=0.08)
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(covariance, abs=0.15)
    is_outlier = f"distance > {chi_square_quantile(0.999, 2)}"
    confusion_matrix = to_multiset(
        estimator.with_distances(vectors_df, estimates_df), "planted", is_outlier
    )
    assert confusion_matrix[True, True] == 600 and confusion_matrix[False, True] < 10


def test_scores_documents_per_source_and_pools_small_sources(frame):
    def generate_table_text(seed: int) -> str:
        return generate_text(seed, 60).replace(" ", " | ")

    rows = [(n, generate_text(n, 60), "en", "news", 0) for n in range(60)]
    rows += [(n, generate_table_text(n), "en", "tables", 0) for n in range(100, 160)]
    rows += [(n, generate_text(n, 60), "en", f"blog-{n}", 0) for n in range(200, 260)]
    outliers = [
        (900, generate_table_text(0), "en", "news", 0),
        (901, generate_text(0, 60), "en", "tables", 0),
    ]
    outliers += [(902, generate_table_text(1), "en", None, 0)]
    verdicts_df = score_quality(
        frame(
            DOCUMENT_SCHEMA,
            *rows,
            *outliers,
            (903, generate_table_text(2), "rare", "news", 0),
        )
    )
    assert to_multiset(verdicts_df.filter("NOT kept"), "doc_id") == to_multiset(
        zip([900, 901, 902])
    )
    assert to_multiset(
        verdicts_df.filter("distance IS NULL"), "doc_id", "kept"
    ) == to_multiset([(903, True)])


def test_returns_verdict_for_every_edge_case_row(spark):
    docs = create_edge_case_documents(spark)
    verdicts = to_multiset(score_quality(docs), "doc_id", "n_words", "kept")
    word_counts = [0, 0, 0, 30, 30, 30, 250_001]
    assert verdicts == to_multiset(
        zip([1, 2, 3, 4, 4, None, 6], word_counts, map(bool, word_counts))
    )
    assert score_quality(docs, min_stratum_rows=1).filter("distance >= 0").count() == 4
    assert score_quality(docs.limit(0)).count() == 0


def test_verdicts_agree_with_held_out_labels(spark):
    folder = data_folder("sf0.1")
    labels_df = spark.read.parquet(f"{folder}/labels.parquet")
    labeled_df = (
        queries.quality_verdicts(spark, folder)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = to_multiset(labeled_df, "quality", "kept")
    assert (
        confusion_matrix[1, False] < 0.005 * confusion_matrix[1, True]
        and confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]
    )
