"""Helpers for running checkpointed streaming queries and storing their output."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from sluiceway.operators.latest import latest_rows
from sluiceway.sources.folders import Folder
from sluiceway.sources.scratch import scratch_scope

# Spark reprocesses at most the last micro-batch, which needs the version preceding that batch.
RETAINED_VERSIONS = 3


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield the query and stop it on exit, even if the block raises."""
    try:
        yield query
    finally:
        query.stop()


def start_foreach_batch(
    stream_df: DataFrame,
    folder: Folder,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
    interval: str = "0 seconds",
) -> StreamingQuery:
    """Start or resume a query. After a failure, ``process_batch`` reruns the unfinished batch."""
    checkpoint = folder / "checkpoint"
    started_marker = folder / "_started"
    # Without the checkpoint, batch IDs would restart and new batches would look already committed.
    if started_marker.exists() and not checkpoint.exists():
        raise FileNotFoundError(
            f"{folder.path} has lost its checkpoint; use a new folder"
        )
    checkpoint.create()
    started_marker.create()

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        process_with_cleanup
    )
    return writer.trigger(processingTime=interval).start(
        checkpointLocation=checkpoint.path
    )


class UpdateModeTable:
    """An update-mode sink for a streaming aggregation, with changes visible after each batch."""

    def __init__(
        self, aggregated_df: DataFrame, keys: Sequence[str], folder: Folder
    ) -> None:
        self._aggregate = aggregated_df
        self._keys = keys
        self._folder = folder
        self._updates = folder / "updates"

    def start(self) -> StreamingQuery:
        """Start or resume the query that writes each micro-batch's updated rows."""
        return start_foreach_batch(self._aggregate, self._folder, self._store, "update")

    def read(self) -> DataFrame:
        """Return the latest aggregates for each grouping key."""
        schema = StructType([*self._aggregate.schema, StructField("batch", LongType())])
        return latest_rows(self._updates.read(schema), self._keys, ["batch"]).drop(
            "batch"
        )

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        partition = self._updates.part("batch", batch_id)
        if partition.is_published():
            # A retried batch must still be evaluated so that Spark commits its state store.
            updates_df.write.format("noop").mode("append").save()
        else:
            partition.publish(updates_df)


class AppendModeTable:
    """An append-mode table whose finalized rows are written exactly once by Spark's file sink."""

    def __init__(self, stream_df: DataFrame, folder: Folder) -> None:
        self._stream = stream_df
        self._checkpoint = folder / "checkpoint"
        self._rows = folder / "rows"

    def start(self) -> StreamingQuery:
        """Start or resume the append query."""
        writer = self._stream.writeStream.option(
            "checkpointLocation", self._checkpoint.path
        )
        return writer.format("parquet").start(self._rows.path)

    def read(self) -> DataFrame:
        """Read the rows written so far."""
        return self._rows.read(self._stream.schema)
