"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes a SparkSession, the previous stage's output, and the table directory described in
`martwright.llm.queries`. Every stage except the last preserves its input columns. See each stage's
underlying operator for how it handles nulls, empty texts and duplicate rows.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from martwright.llm.batches import configure_arrow_batch_size
from martwright.llm.decontamination import drop_contaminated
from martwright.llm.mixing import mix_sources
from martwright.llm.near_duplicates import drop_near_duplicates
from martwright.llm.queries import OWNERSHIP_COLUMNS, MIX_CONFIG, abuse_model
from martwright.llm.secret_scan import mask_live_secrets
from martwright.llm.toxicity import drop_toxic
from martwright.session import build_session, materialize
from martwright.sources.archive import Archive


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels``. Null and empty texts are kept."""
    configure_arrow_batch_size(spark)
    return drop_toxic(docs, abuse_model(docs, tables_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    configure_arrow_batch_size(spark)
    return drop_contaminated(docs, Archive(spark, tables_dir).table("benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask likely live secrets and recompute ``n_chars``. Keeps all rows; null texts stay null."""
    configure_arrow_batch_size(spark)
    masked_df = mask_live_secrets(docs, **OWNERSHIP_COLUMNS)
    return masked_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Return one row per sampled copy, numbered by ``copy_no``. Null counts as its own source."""
    return mix_sources(docs, MIX_CONFIG)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = Archive(spark, tables_dir).table("documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the mix as Parquet."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("--tables", required=True, help="the folder to read")
    parser.add_argument("--output", required=True, help="a new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
