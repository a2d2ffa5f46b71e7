"""Command-line interface with one idempotent subcommand per warehouse and one for reporting."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from martwright.plans.food.dashboard import build_revenue_dashboard
from martwright.plans.food.warehouse import run_food_warehouse
from martwright.plans.hotel.warehouse import run_hotel_warehouse
from martwright.plans.movie.warehouse import run_movie_warehouse
from martwright.plans.rental.warehouse import run_rental_warehouse
from martwright.plans.sales.warehouse import MERGE_INTERVAL, SalesWarehouse
from martwright.session import build_session
from martwright.sources.archive import Archive
from martwright.sources.folders import Folder


def _run_food_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Ingest new food CSV files and load the hub, dimension and fact tables."""
    run_food_warehouse(
        spark,
        args.stage,
        args.warehouse,
        args.clock,
        as_of=args.as_of,
        numbered=args.numbered,
    )


def _run_hotel_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Process new hotel CSV exports through the bronze, silver and gold layers."""
    run_hotel_warehouse(spark, args.stage, args.warehouse, args.clock)


def _run_rental_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Update the rental tables and snapshots from the staging tables."""
    run_rental_warehouse(Archive(spark, args.sources), args.warehouse, args.until)


def _run_movie_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Build and test the movie models for each new load."""
    run_movie_warehouse(
        Archive(spark, args.sources), args.releases, args.warehouse, args.until
    )


def _run_sales_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Ingest incoming sales CSV files and merge their changes into the clean table."""
    warehouse = SalesWarehouse(Folder(spark, args.warehouse))
    warehouse.run(Folder(spark, args.stage), None if args.drain else args.every)
    if not args.drain:
        spark.streams.awaitAnyTermination()


def _print_revenue_report(spark: SparkSession, args: Namespace) -> None:
    """Print the revenue dashboard for an existing food warehouse as one JSON object per row."""
    dashboard_df = build_revenue_dashboard(spark, args.warehouse, args.year, args.month)
    for row in (
        dashboard_df.orderBy("panel", "place")
        .selectExpr("to_json(struct(*))")
        .collect()
    ):
        print(row[0])


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="martwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, input_arg: str | None = None
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if input_arg:
            subparser.add_argument(
                f"--{input_arg}", required=True, help="the folder to read"
            )
        subparser.add_argument(
            "--warehouse", required=True, help="the folder of stored tables"
        )
        return subparser

    food = add_command("food", _run_food_pipeline, "stage")
    food.add_argument(
        "--as-of", type=date.fromisoformat, help="the last day of the calendar"
    )
    food.add_argument(
        "--numbered", action="store_true", help="records end with a serial number"
    )
    hotel = add_command("hotel", _run_hotel_pipeline, "stage")
    rental = add_command("rental", _run_rental_pipeline, "sources")
    movie = add_command("movie", _run_movie_pipeline, "sources")
    movie.add_argument(
        "--releases", required=True, help="the CSV list of release dates"
    )
    sales = add_command("sales", _run_sales_pipeline, "stage")
    sales.add_argument(
        "--every", default=MERGE_INTERVAL, help="how often to look for changes"
    )
    sales.add_argument(
        "--drain", action="store_true", help="handle what is pending, then stop"
    )
    report = add_command("report", _print_revenue_report)
    report.add_argument(
        "--year", type=int, help="by default the last year with a delivery"
    )
    report.add_argument(
        "--month", type=int, help="by default the year's last active month"
    )
    for subparser in (food, hotel):
        now = datetime.now(UTC).isoformat()
        subparser.add_argument(
            "--clock",
            type=_parse_utc_timestamp,
            default=now,
            help="the time of the load",
        )
    for subparser in (rental, movie):
        subparser.add_argument(
            "--until",
            type=_parse_utc_timestamp,
            default=datetime.max,
            help="the last load",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(), args)
