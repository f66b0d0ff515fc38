"""Replay a stored table through a streaming job in order, for backfills and dry runs."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from sluiceway.functions.times import DAY_MS
from sluiceway.operators.search import INSERTION_POINT, binary_search
from sluiceway.session import get_shuffle_partitions
from sluiceway.sources.folders import Folder
from sluiceway.sources.scratch import materialize, scratch_folder
from sluiceway.sources.sizes import estimate_source_row_count
from sluiceway.streaming.batches import running
from sluiceway.streaming.clock import HEARTBEAT_SCHEMA, EventClock

MIN_BATCHES = 3
# Target rows per task in a micro-batch. Lower for queries that keep the rows in the state store.
ROWS_PER_TASK = 2_000_000
ROWS_PER_STATEFUL_TASK = 500_000

_SMALL_TABLE_ROWS = 50_000
_SAMPLES_PER_RANGE = 256
# Oversampling factor N before the row count is known; enough if filters keep at least 1 in N rows.
_SPARE_SAMPLES = 8


class TableReplay:
    """Range-partitions a table by a sort key and moves the ranges to an inbox directory in order.

    Each range is written by many tasks and appears in the inbox all at once, so a stream reads it
    as one parallel micro-batch. The sort key is a timestamp or numeric column, followed by optional
    integer tie-breakers. Large tables are split into more than ``MIN_BATCHES`` ranges as needed to
    keep the micro-batch size proportional to the cluster.

    Counting, sampling and partitioning each scan the input. With ``is_costly``, the input is
    materialized once to a scratch table, and is counted and sampled during that write.
    """

    def __init__(
        self,
        rows: DataFrame,
        order_by: str | Sequence[str],
        folder: Folder,
        rows_per_task: int = ROWS_PER_TASK,
        is_costly: bool = False,
    ) -> None:
        self.inbox = (folder / "inbox").create()
        self._heartbeats = (folder / "heartbeats").create()
        self._staged = folder / "staged"
        self._schema = rows.schema

        sort_col, *tiebreak_cols = [order_by] if isinstance(order_by, str) else order_by
        is_timestamp = dict(rows.dtypes)[sort_col] == "timestamp"
        sort_value = F.unix_millis(sort_col) if is_timestamp else F.col(sort_col)
        sort_key = F.struct(sort_value.alias(sort_col), *tiebreak_cols)
        max_range_rows = rows_per_task * get_shuffle_partitions(folder.spark)

        metrics = (F.count("*"), F.min(sort_value), F.max(sort_value))
        if is_costly:
            sampled_fraction = _SPARE_SAMPLES * _compute_sample_fraction(
                estimate_source_row_count(rows), max_range_rows
            )
            observation = Observation()
            rows = materialize(
                rows.withColumn(
                    "_drawn", F.when(F.rand(seed=0) < sampled_fraction, sort_key)
                )
                .observe(observation, *metrics, F.collect_list("_drawn"))
                .drop("_drawn")
            )
            row_count, min_value, max_value, sample = observation.get.values()
        else:
            sampled_fraction, sample = 0.0, []
            row_count, min_value, max_value = rows.agg(*metrics).first()
        self._first = min_value or 0
        self._last = max_value or 0
        num_ranges = _compute_range_count(row_count, max_range_rows)
        self._rows_per_range = row_count // num_ranges

        keys_df = rows.select(sort_key.alias("place"))
        required_fraction = _compute_sample_fraction(row_count, max_range_rows)
        if sampled_fraction < required_fraction:
            sample = [
                row.place for row in keys_df.sample(required_fraction, seed=0).collect()
            ]
        boundaries = _compute_range_boundaries(
            sample, keys_df.schema["place"].dataType, num_ranges
        )
        bucketed_df = binary_search(
            rows, boundaries, num_ranges - 1, sort_key, keep=rows.columns
        )
        self._staged.publish(
            bucketed_df.withColumnRenamed(INSERTION_POINT, "range"),
            partition_by=["range"],
        )
        self._waiting = self._staged.part_numbers("range")

    def settings(self) -> dict[str, str]:
        """Return the Spark config for starting a stateful query on this replay.

        Every state store partition is committed on every batch, so shuffle partitions are capped
        at what the core count or data volume needs. No-data micro-batches, which only advance the
        watermark, are disabled because the next range is always available.
        """
        spark = self.inbox.spark
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            self._rows_per_range // _SMALL_TABLE_ROWS,
        )
        return {
            "spark.sql.shuffle.partitions": str(
                min(num_partitions, get_shuffle_partitions(spark))
            ),
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        }

    def stream(self) -> DataFrame:
        """Read the inbox as a streaming DataFrame with the table's schema."""
        return self.inbox.read_stream(self._schema)

    def clock(self, *others: TableReplay) -> EventClock:
        """Return an event clock starting before this replay and ``others``; see :meth:`finish`."""
        first_ms = min(replay._first for replay in (self, *others))
        heartbeats_df = self._heartbeats.read_stream(HEARTBEAT_SCHEMA)
        origin_ms = (first_ms // DAY_MS - 1) * DAY_MS
        return EventClock(lateness_ms=1, origin_ms=origin_ms, heartbeats=heartbeats_df)

    def deliver(self) -> DataFrame | None:
        """Move the next range to the inbox and return its rows, or None if no ranges remain."""
        if not self._waiting:
            return None
        range_id = self._waiting.pop(0)
        target_dir = self.inbox / f"range-{range_id:05}"
        self._staged.part("range", range_id).move_to(target_dir)
        return target_dir.read(self._schema)

    def batches(self) -> Iterator[DataFrame]:
        """Deliver and yield the remaining ranges one at a time."""
        while (batch_df := self.deliver()) is not None:
            yield batch_df

    def finish(self, query: StreamingQuery, *others: TableReplay) -> None:
        """Advance event time to one day after the last row so that open windows close."""
        end_ms = max(replay._last for replay in (self, *others)) + DAY_MS
        heartbeat_df = self.inbox.spark.range(end_ms, end_ms + 1, numPartitions=1).toDF(
            "time_ms"
        )
        # The first batch advances the watermark, and the second emits the closed windows.
        for name in ("advance", "flush"):
            (self._heartbeats / name).publish(heartbeat_df)
            query.processAllAvailable()


def _compute_range_count(row_count: int, max_range_rows: int) -> int:
    return max(MIN_BATCHES, row_count // max_range_rows + 1)


def _compute_sample_fraction(row_count: int, max_range_rows: int) -> float:
    sample_size = _SAMPLES_PER_RANGE * _compute_range_count(row_count, max_range_rows)
    return min(sample_size / max(row_count, 1), 1.0)


def _compute_range_boundaries(
    sample: Sequence[Row], key_type: StructType, num_ranges: int
) -> Column:
    """Return range boundaries spaced evenly over the distinct sampled sort keys."""
    keys = sorted(set(map(tuple, sample)))
    boundaries = []
    for index in sorted(
        {len(keys) * i // num_ranges for i in range(1, num_ranges)} - {0}
    ):
        # A boundary without tie-breakers sorts before all rows at its time, keeping them together.
        is_tied = keys[index - 1][0] == keys[index][0]
        boundaries.append(
            dict(zip(key_type.names, keys[index] if is_tied else keys[index][:1]))
        )
    return F.from_json(F.lit(json.dumps(boundaries)), ArrayType(key_type))


@contextmanager
def replaying(
    rows: DataFrame,
    order_by: str | Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
    is_costly: bool = False,
) -> Iterator[TableReplay]:
    """Yield a replay staged in a scratch directory that is deleted on exit."""
    folder = scratch_folder(rows.sparkSession, "replay")
    try:
        yield TableReplay(rows, order_by, folder, rows_per_task, is_costly)
    finally:
        folder.remove()


def run_replays(query: StreamingQuery, *replays: TableReplay) -> None:
    """Deliver the replays' remaining ranges in lockstep, waiting for the query after each step."""
    query.processAllAvailable()
    for _ in zip_longest(*(replay.batches() for replay in replays)):
        query.processAllAvailable()


def run_replay_with_restart(
    start_query: Callable[[], StreamingQuery], replay: TableReplay
) -> None:
    """Process one range, stop the query, deliver another, then restart and run to completion."""
    replay.deliver()
    with running(start_query()) as query:
        query.processAllAvailable()
    replay.deliver()
    with running(start_query()) as query:
        run_replays(query, replay)
