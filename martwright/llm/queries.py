"""Queries that run each operator on its full input table with production settings.

Every query takes a session and a directory containing ``documents`` (doc_id, text, lang, source,
n_chars), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url,
html), each stored as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, expr, length, lit, size

from martwright.llm import personal_data, secret_scan, web_archive
from martwright.llm.abuse import AbuseModel
from martwright.llm.decontamination import find_contamination
from martwright.llm.fluency import score_documents
from martwright.llm.main_text import extract_main_text, train_on_landmarks
from martwright.llm.mixing import MixConfig, plan_mix
from martwright.llm.near_duplicates import cluster_near_duplicates
from martwright.llm.quality import score_quality
from martwright.llm.spans import span_summary
from martwright.llm.subwords import SubwordTokenizer
from martwright.llm.toxicity import score_toxicity, train_abuse_model
from martwright.session import materialize, scratch_folder
from martwright.sources.archive import Archive

MIX_CONFIG = MixConfig(weights=(5, 2, 1), total=1.5, max_repeats=2)

# Documents have no repository column, so treat each as its own repository, owned by its source.
OWNERSHIP_COLUMNS = {"owner_column": "source", "repository_column": "doc_id"}


def _load_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Archive(spark, sf_dir).table("documents")


def _in_fold(num_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def abuse_model(docs: DataFrame, sf_dir: str) -> AbuseModel:
    """Train the toxicity model, holding out one third of the labels."""
    labels = Archive(docs.sparkSession, sf_dir).table("labels")
    return train_abuse_model(docs, labels.filter(~_in_fold(3, 1)))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the unobfuscated ones."""
    detections = personal_data.find_personal_data(_load_documents(spark, sf_dir))
    return detections.select(
        "doc_id", *span_summary(col("spans"), personal_data.PII_KINDS)
    )


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files and read each page's record back through the merged index.

    The pages have no capture time, so they all get the same timestamp.
    """
    folder = scratch_folder(spark, "web-archive")
    pages = Archive(spark, sf_dir).table("pages")
    index = web_archive.write_collection(pages, folder, captured_at=lit(None))
    records = web_archive.read_records(index, folder)
    records = records.withColumn("payload_bytes", length("payload").cast("long"))
    records = materialize(records.drop("payload", "url"), "archived-records")
    return web_archive.resolve_revisits(
        records, ["payload_bytes", "payload_digest"]
    ).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "timestamp", "position", "capture_no"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, with their positions."""
    return find_contamination(
        _load_documents(spark, sf_dir), Archive(spark, sf_dir).table("benchmark")
    )


def language_model_scores(
    spark: SparkSession, sf_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under models trained on 6/7 of the documents."""
    return score_documents(
        _load_documents(spark, sf_dir),
        _in_fold(7, 2),
        SubwordTokenizer.load(vocabulary),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    docs = _load_documents(spark, sf_dir)
    return score_toxicity(docs, abuse_model(docs, sf_dir)).select(
        "doc_id",
        _in_fold(3, 1).alias("held_out"),
        "score",
        "predicted",
        size("hits").alias("n_hits"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and other boilerplate."""
    pages = Archive(spark, sf_dir).table("pages")
    return extract_main_text(pages, train_on_landmarks(pages))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of copies and words sampled from each document under `MIX_CONFIG`."""
    return plan_mix(_load_documents(spark, sf_dir), MIX_CONFIG)


def duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the minimum id in each document's cluster of exact and near duplicates."""
    return cluster_near_duplicates(_load_documents(spark, sf_dir))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes quality checks for its language and source."""
    return score_quality(_load_documents(spark, sf_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "distance"),
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's candidate secrets, with counts of likely live ones and copied examples."""
    detections = secret_scan.find_secrets(
        _load_documents(spark, sf_dir), **OWNERSHIP_COLUMNS
    )
    return detections.select(
        "doc_id",
        *span_summary(col("spans"), secret_scan.BASE_KINDS),
        expr("bigint(size(filter(spans, x -> x.verdict = 'live')))").alias("n_live"),
        expr("bigint(size(filter(spans, x -> x.verdict = 'example')))").alias(
            "n_examples"
        ),
        array_join("spans.verdict", ",").alias("verdicts"),
    )
