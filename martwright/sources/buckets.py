"""Parquet folders bucketed by key, so joins and window functions on that key avoid a shuffle.

Spark only reads and writes bucketed data through its catalog. The tables registered here are
external and exist for a single statement, so the folders remain usable from any session without
a persistent catalog.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.functions.sql import column_list, literal, quoted
from martwright.operators.governance import get_column_tags, tag_columns
from martwright.sources.folders import Folder, escape_glob


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"martwright_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def can_bucket(folder: Folder) -> bool:
    """Return whether the path has no glob characters, which the catalog would treat as a pattern."""
    return escape_glob(folder.path) == folder.path


def write_bucketed(
    df: DataFrame, folder: Folder, keys: Sequence[str], num_buckets: int
) -> None:
    """Write ``df`` to a new folder with one sorted file per bucket."""
    writer = df.repartition(num_buckets, *map(quoted, keys)).write.bucketBy(
        num_buckets, list(keys)
    )
    with _temporary_catalog_table(df.sparkSession) as table_name:
        writer.sortBy(list(keys)).saveAsTable(
            table_name, format="parquet", path=folder.uri()
        )


def read_bucketed(
    root: Folder,
    subfolders: Sequence[str],
    schema: StructType,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read the output of `write_bucketed` from ``subfolders`` of ``root``, bucketed by ``keys``."""
    location = f"{root.uri()}/{{{','.join(subfolders)}}}"
    columns_ddl = ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    with _temporary_catalog_table(root.spark) as table_name:
        root.spark.sql(f"""CREATE TABLE {table_name} ({columns_ddl}) USING parquet
            CLUSTERED BY ({column_list(keys)}) INTO {num_buckets} BUCKETS
            LOCATION {literal(location)}""")
        return tag_columns(root.spark.table(table_name), get_column_tags(schema))
