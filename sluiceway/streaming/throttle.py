"""Rate limiting for unbounded streams.

Spark's keyed state would route all rows for a key through one task. Instead, each micro-batch runs
through the batch throttle, starting from the limiter state saved by the previous batch. Skewed keys
are split just as in batch mode, and a stream can resume from a batch job's state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluiceway.loads.ledger import GrantLedger, compute_horizon
from sluiceway.operators.throttle import Limiter
from sluiceway.session import run_concurrently
from sluiceway.sources.folders import Folder, VersionedTable
from sluiceway.streaming.batches import RETAINED_VERSIONS, start_foreach_batch
from sluiceway.streaming.timers import WallClockRelease

_HISTORY_BATCH = -1


class ThrottledStream:
    """Assigns each streaming row a grant time immediately, even if that time is in the future.

    A key's limiter state is created by its first row and holds at most ``burst`` grant times. For
    in-order input, grants match the batch throttle regardless of batch boundaries and restarts.
    Late rows are queued behind those already granted and are never dropped.

    Limiter state is retained indefinitely unless ``max_lateness`` bounds how late a row can be.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        limiter: Limiter,
        folder: Folder,
        max_lateness: int | None = None,
    ) -> None:
        self.ledger = GrantLedger(
            folder, limiter, stream_df.schema, keep_states=RETAINED_VERSIONS
        )
        self._stream = stream_df
        self._folder = folder
        self._max_lateness = max_lateness
        self._backfilled = folder / "_backfilled"

    def backfill(self, history_df: DataFrame) -> None:
        """Process historical rows once, as a batch, to initialize the stream's limiter state."""
        if self._backfilled.exists():
            return
        if set(self.ledger.table.part_numbers("batch")) - {_HISTORY_BATCH}:
            raise ValueError("history has to be granted before the stream first starts")
        self._handle(history_df, _HISTORY_BATCH)
        self._backfilled.create()

    def start(self) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint."""
        has_history = self.ledger.table.part("batch", _HISTORY_BATCH).exists()
        if has_history and not self._backfilled.exists():
            raise ValueError(
                "the backfill was interrupted; run it again before the stream starts"
            )
        return start_foreach_batch(self._stream, self._folder, self._handle)

    def grants(self) -> DataFrame:
        """Return all grants so far, including backfilled ones."""
        return self.ledger.grants()

    def on_wall_clock(
        self, send: Callable[[DataFrame, int], object] | None = None
    ) -> WallClockRelease:
        """Return a separate job that releases each row when the wall clock reaches its grant time."""
        return WallClockRelease(self.ledger, self._folder / "timers", send)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        grants_df = self.ledger.grant(batch_id, batch_df)
        self.ledger.close(
            batch_id,
            grants_df,
            compute_horizon(self.ledger.clock(batch_id), self._max_lateness),
        )


class ReleasedStream(ThrottledStream):
    """Buffers each granted row until the stream's event time has passed its grant time.

    Event time is the latest arrival across all keys, so a row is released even if its own key goes
    idle. Pending rows are persisted with each batch and survive a restart.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        limiter: Limiter,
        folder: Folder,
        max_lateness: int | None = None,
    ) -> None:
        super().__init__(stream_df, limiter, folder, max_lateness)
        self._held = VersionedTable(
            folder / "held", self.ledger.schema, RETAINED_VERSIONS
        )
        self._released = folder / "released"

    def released(self) -> DataFrame:
        """Return the rows released so far, each exactly once."""
        return self._released.read(self.ledger.schema)

    def held(self) -> DataFrame:
        """Return the rows still pending release."""
        return self._held.current()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        grants_df = self.ledger.grant(batch_id, batch_df)
        held_df = self._held.before(batch_id)
        pending_df = grants_df if held_df is None else grants_df.unionByName(held_df)
        event_time_ms = self.ledger.clock(batch_id)
        is_due = F.col("grant_ms") < F.lit(event_time_ms)
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.ledger.close(
                batch_id, grants_df, compute_horizon(event_time_ms, self._max_lateness)
            ),
            lambda: self._released.part("batch", batch_id).publish(
                pending_df.where(is_due)
            ),
            lambda: self._held.publish(batch_id, pending_df.where(~is_due)),
        )
