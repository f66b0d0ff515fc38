"""Event-time and watermark helpers for streams with epoch-millisecond timestamps."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import QueryProgressEvent

log = logging.getLogger(__name__)

EVENT_TIME_COLUMN = "event_time"
HEARTBEAT_SCHEMA = "time_ms BIGINT"
_REPORT_TIMEOUT_MS = 600_000


@dataclass(frozen=True)
class EventClock:
    """Event-time settings that determine when a monitor closes windows and evicts state.

    Attributes:
        lateness_ms: Allowed lateness relative to the maximum event time seen. Later rows are
            dropped, and :func:`reporting_late_rows` reports them.
        origin_ms: A midnight before the first row, used as Spark's initial watermark.
        heartbeats: A stream of ``time_ms`` values that advance the watermark while input is idle.
    """

    lateness_ms: int
    origin_ms: int = 0
    heartbeats: DataFrame | None = None

    def watermark(self, df: DataFrame, time_col: str) -> DataFrame:
        """Add a watermarked ``EVENT_TIME_COLUMN`` and union heartbeats as otherwise null rows."""
        events_df = df.withColumn(EVENT_TIME_COLUMN, self._event_time(time_col))
        if self.heartbeats is not None:
            heartbeats_df = self.heartbeats.select(
                self._event_time("time_ms").alias(EVENT_TIME_COLUMN)
            )
            events_df = events_df.unionByName(heartbeats_df, allowMissingColumns=True)
        return events_df.withWatermark(
            EVENT_TIME_COLUMN, f"{self.lateness_ms} milliseconds"
        )

    def epoch_ms(self, event_time_col: str) -> Column:
        """Convert an event-time column, such as a window start, to epoch milliseconds."""
        return F.unix_millis(event_time_col) + self.origin_ms

    def _event_time(self, time_col: str) -> Column:
        return F.timestamp_millis(F.col(time_col) - self.origin_ms)


class _LateRowListener(StreamingQueryListener):
    def __init__(self) -> None:
        self.dropped: Counter[str] = Counter()

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if count := sum(op.numRowsDroppedByWatermark for op in progress.stateOperators):
            self.dropped[str(progress.id)] += count
            log.warning(
                "Query %s dropped at least %d rows that came too late",
                progress.id,
                count,
            )

    def onQueryStarted(self, event: object) -> None:
        """No-op: no rows have been dropped yet."""

    def onQueryTerminated(self, event: object) -> None:
        """No-op: every batch has already been reported."""


@contextmanager
def reporting_late_rows(spark: SparkSession) -> Iterator[Counter[str]]:
    """Log a warning for each batch that drops late rows, and yield the counts by query ID.

    Late rows combined by partial aggregation before the shuffle count as one.
    """
    listener = _LateRowListener()
    spark.streams.addListener(listener)
    try:
        yield listener.dropped
    finally:
        spark._jsc.sc().listenerBus().waitUntilEmpty(_REPORT_TIMEOUT_MS)
        spark.streams.removeListener(listener)
