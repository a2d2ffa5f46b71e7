"""Apply vectorized functions to DataFrame rows in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from martwright.functions.sql import quoted

CHUNK_BYTES = 2**20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_FAN_IN = 64
_PARTIAL_SUM_SCHEMA = "part long, vector binary"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to two chunks, unless the session already sets a limit.

    The default allows 64 MB per batch, and an executor holds several copies in off-heap memory.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 2 * CHUNK_BYTES)


def column(name: str) -> Column:
    """Reference a column by its exact name, treating dots as literal characters."""
    return col(quoted(name))


def as_utf8_text(name: str) -> Column:
    """Cast a column to string, mapping null to an empty string and invalid UTF-8 to U+FFFD."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def iter_chunks(values: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Slice a string or binary array into chunks of about ``size`` bytes, keeping values intact."""
    lengths = pc.binary_length(values).to_numpy().astype(np.int64)
    _, chunk_starts = np.unique(
        (np.cumsum(lengths) - lengths) // size, return_index=True
    )
    for start, end in pairwise([*chunk_starts.tolist(), len(values)]):
        yield values.slice(start, end - start)


def chunked_udf(
    func: Callable[[pa.Array], pa.Array | list],
    return_type: str,
    size: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of a non-null column.

    ``func`` returns one value of the SQL type ``return_type`` per row. The UDF is marked
    nondeterministic only to stop the optimizer from inlining it into filters and running it twice.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batch(values: pa.Array) -> pa.Array:
        results = [
            pa.array(func(chunk), arrow_type) for chunk in iter_chunks(values, size)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(process_batch, data_type).asNondeterministic()


def text_udf(
    func: Callable[[str], object], return_type: str
) -> Callable[[Column], Column]:
    """Create a `chunked_udf` that applies ``func`` to one string at a time."""
    return chunked_udf(
        lambda texts: [func(text) for text in texts.to_pylist()], return_type
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(
        [pa.array(x) for x in fields.values()], list(fields)
    )


def tree_sum_partitions(
    rows: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], np.ndarray], length: int
) -> np.ndarray:
    """Apply ``func`` to each partition and sum the resulting vectors.

    Uses tree aggregation, so neither a task nor the driver holds more than 64 vectors at once.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = func(batches).astype(np.float64).tobytes()
        yield pa.record_batch(
            {"part": [TaskContext.get().partitionId()], "vector": [vector]}
        )

    def sum_vectors(partials: pa.Table) -> np.ndarray:
        vectors = partials.sort_by("part")["vector"].to_pylist()
        return sum(map(np.frombuffer, vectors), np.zeros(length))

    def merge_partials(partials: pa.Table) -> pa.Table:
        return pa.table(
            {
                "part": partials["parent"][:1],
                "vector": [sum_vectors(partials).tobytes()],
            }
        )

    sums_df = rows.mapInArrow(map_partition, _PARTIAL_SUM_SCHEMA)
    num_partials = rows.rdd.getNumPartitions()
    while num_partials > _FAN_IN:
        sums_df = sums_df.withColumn("parent", expr(f"part div {_FAN_IN}"))
        sums_df = sums_df.groupBy("parent").applyInArrow(
            merge_partials, _PARTIAL_SUM_SCHEMA
        )
        num_partials = -(-num_partials // _FAN_IN)
    return sum_vectors(sums_df.toArrow())
