"""Run one training-data job on a directory of tables and write the result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from martwright.llm import queries
from martwright.session import build_session

JOBS = (
    queries.archive_round_trip,
    queries.page_texts,
    queries.quality_verdicts,
    queries.language_model_scores,
    queries.toxicity_scores,
    queries.personal_data_spans,
    queries.secret_spans,
    queries.duplicate_classes,
    queries.benchmark_leaks,
    queries.source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    parser = ArgumentParser(prog="martwright.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("--tables", required=True, help="the folder to read")
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.job(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
