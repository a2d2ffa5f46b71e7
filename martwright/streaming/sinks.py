"""Write streaming micro-batches to stored tables with exactly-once semantics.

On restart, Spark replays the uncommitted micro-batch with the same ID and the same rows.
Table writes are idempotent per batch, so a handler can write to several tables and safely be
interrupted between any two writes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.sql import literal, quoted
from martwright.sources.folders import Folder

BatchHandler = Callable[[int, DataFrame], None]

# Table batch IDs reserved per micro-batch, so that it can be processed in several steps.
BATCHES_PER_TRIGGER = 1_000_000


def run_stream(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: Folder,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``handler(batch_id, batch_df)`` for each micro-batch of ``stream_df``.

    Args:
        trigger_interval: Processing-time interval, such as ``"1 minute"``, for a query that keeps
            running in the background. If omitted, process all available data and block until the
            query terminates.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", checkpoint.path
    ).foreachBatch(
        lambda batch_df, micro_batch_id: handler(
            micro_batch_id * BATCHES_PER_TRIGGER, batch_df
        )
    )
    if trigger_interval:
        return writer.trigger(processingTime=trigger_interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def get_micro_batch_load_times(
    batch_df: DataFrame, load_time_col: str
) -> list[datetime]:
    """Return the distinct load timestamps in a micro-batch, in ascending order."""
    return sorted(
        row[0]
        for row in batch_df.selectExpr(quoted(load_time_col)).distinct().collect()
    )


def split_by_load(
    batch_id: int, batch_df: DataFrame, load_time_col: str
) -> Iterator[tuple[int, DataFrame]]:
    """Yield a batch ID and DataFrame for each load in a micro-batch, in ``load_time_col`` order."""
    for offset, loaded_at in enumerate(
        get_micro_batch_load_times(batch_df, load_time_col) or [None]
    ):
        yield batch_id + offset, batch_df.filter(
            f"{quoted(load_time_col)} = {literal(loaded_at)}"
        )
