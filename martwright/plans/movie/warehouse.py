"""End-to-end movie warehouse pipeline, from the sources to the mart and data quality results."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from martwright.functions.hashing import surrogate_key
from martwright.operators.governance import publish_view
from martwright.operators.history import compute_snapshot_changes
from martwright.operators.quality import build_quality_report
from martwright.plans.movie import models
from martwright.plans.movie.models import Staging
from martwright.session import run_pipelined, run_concurrently
from martwright.sources.archive import (
    Archive,
    get_load_times,
    get_incremental_rows,
    filter_by_load_time,
)
from martwright.sources.csv_files import read_seed
from martwright.sources.folders import Folder
from martwright.sources.tables import KeyedTable, Table, batch_at

TAG_KEY = ["user_id", "movie_id", "tag"]

# Models that depend only on staging and are fully refreshed on each run.
REBUILT_MODELS: dict[str, Callable[[Staging], DataFrame]] = {
    "movie_dim_movies": models.dim_movies,
    "movie_dim_users": models.dim_users,
    "movie_dim_tags": models.dim_tags,
    "movie_fact_scores": models.fact_scores,
}


class MovieWarehouse:
    """The model tables and data quality results stored under one root folder."""

    def __init__(self, sources: Archive, root: Folder):
        self.spark = root.spark
        self.sources = sources
        names = [
            *REBUILT_MODELS,
            "movie_fact_ratings",
            "movie_with_tags",
            "movie_release_mart",
        ]
        self.tables = {name: Table(root / "models" / name) for name in names}
        self.tables["movie_tag_snapshot"] = KeyedTable(
            root / "models" / "movie_tag_snapshot", TAG_KEY, version="opened_at"
        )
        self.test_results = Table(root / "test_results")
        self.views: dict[str, DataFrame] = {}

    def run(self, releases: DataFrame, until: datetime = datetime.max) -> None:
        """Build and test every model once for each new load up to ``until``."""
        self.views = _publish_staging_views(Staging(self.sources, until), releases)
        feeds = [self.sources.read(source) for source in (models.RATINGS, models.TAGS)]
        load_times = get_load_times(
            *(get_incremental_rows(self.test_results, df, until) for df in feeds)
        )
        pending_loads = [
            load_time
            for load_time in load_times
            if self.test_results.needs(batch_at(load_time))
        ]
        run_pipelined(
            self.spark,
            pending_loads,
            self._build_base,
            partial(self._build_marts, releases),
        )

    def append_ratings(self, load_time: datetime) -> None:
        """Append newly loaded ratings that are past the fact table's high-water mark."""
        fact = self.tables["movie_fact_ratings"]
        incoming = get_incremental_rows(
            fact, models.get_non_null_ratings(Staging(self.sources)), load_time
        )
        new_ratings = models.RATINGS_HIGH_WATER_MARK.new_rows(
            fact.read_if_exists(), incoming
        )
        fact.append(batch_at(load_time), new_ratings.drop("loaded_at"))

    def snapshot_tags(self, load_time: datetime) -> None:
        """Merge the tag extract at ``load_time`` into the snapshot. A missing extract closes no rows."""
        snapshot = self.tables["movie_tag_snapshot"]
        extract = filter_by_load_time(
            Staging(self.sources).tag_extracts(), load_time
        ).drop("loaded_at")
        if snapshot.exists() and extract.isEmpty():
            return
        changes = compute_snapshot_changes(
            snapshot.current(),
            extract,
            TAG_KEY,
            "tag_timestamp",
            load_time,
            close_missing=True,
        )
        keyed_changes = changes.selectExpr(f"{surrogate_key(*TAG_KEY)} AS row_key", "*")
        snapshot.merge(batch_at(load_time), keyed_changes)

    def layers(self) -> dict[str, dict[str, Table | DataFrame]]:
        """Return the latest run's views and the warehouse tables by layer and name."""
        return {"staging": self.views, "model": self.tables}

    def _build_base(self, load_time: datetime) -> None:
        staging = Staging(self.sources, load_time)
        steps = [
            partial(self.append_ratings, load_time),
            partial(self.snapshot_tags, load_time),
        ]
        for name, build_model in REBUILT_MODELS.items():
            steps.append(
                partial(
                    self.tables[name].replace, batch_at(load_time), build_model(staging)
                )
            )
        run_concurrently(self.spark, steps)

    def _build_marts(self, releases: DataFrame, load_time: datetime) -> None:
        batch_id = batch_at(load_time)
        model_dfs = {
            name: self.tables[name].as_of(batch_id).read()
            for name in models.REQUIRED_COLUMNS
        }
        marts = {
            "movie_with_tags": models.build_movies_with_tags(
                model_dfs["movie_dim_movies"],
                model_dfs["movie_fact_scores"],
                model_dfs["movie_dim_tags"],
            ),
            "movie_release_mart": models.build_release_mart(
                model_dfs["movie_fact_ratings"], releases
            ),
        }
        steps = [
            partial(self.tables[name].replace, batch_id, df)
            for name, df in marts.items()
        ]
        run_concurrently(self.spark, steps)
        self.test_results.replace(
            batch_id, build_quality_report(models.build_quality_checks(model_dfs))
        )


def _publish_staging_views(
    staging: Staging, releases: DataFrame
) -> dict[str, DataFrame]:
    """Publish the staging models and the release dates as views, and return them by name."""
    views = {
        "src_movies": staging.movies(),
        "src_links": staging.links(),
        "src_genome_tags": staging.genome_tags(),
        "src_genome_scores": staging.genome_scores(),
        "src_ratings": staging.ratings().drop("loaded_at"),
        "src_tags": staging.tags().drop("loaded_at"),
        "release_dates": releases,
    }
    return {name: publish_view(df, name) for name, df in views.items()}


def run_movie_warehouse(
    sources: Archive,
    release_csv: str,
    warehouse_folder: str,
    until: datetime = datetime.max,
) -> MovieWarehouse:
    """Build all models for each new load up to ``until``. Rerun to resume after an interruption.

    Failed quality checks don't abort the run; results are stored in `MovieWarehouse.test_results`.
    """
    warehouse = MovieWarehouse(sources, Folder(sources.spark, warehouse_folder))
    warehouse.run(read_seed(sources.spark, release_csv, models.RELEASE_SCHEMA), until)
    return warehouse
