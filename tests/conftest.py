from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from martwright.session import build_session, create_local_dataframe
from martwright.sources.folders import Folder
from tests.odd_sources import write_edge_case_sources

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # The JVM's optimizing JIT compiler is not worth its overhead for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Results must not depend on the session time zone, so use one with daylight saving.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def frame(spark):
    """Return a factory that creates a DataFrame from a schema and rows."""

    def create_df(schema: str, *rows: tuple) -> DataFrame:
        return create_local_dataframe(spark, rows, schema)

    return create_df


@pytest.fixture
def evaluate(frame):
    """Return a helper that maps each input, as column ``x``, to the result of a SQL expression."""

    def evaluate_expression(expression: str, inputs, kind: str = "string") -> dict:
        df = frame(f"x {kind}", *((value,) for value in inputs)).repartition(1)
        return dict(df.selectExpr("x", expression).collect())

    return evaluate_expression


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture(scope="session")
def odd_sources(tmp_path_factory) -> str:
    """Return the path to a folder of small source tables containing mostly edge cases."""
    return write_edge_case_sources(tmp_path_factory.mktemp("odd"))
