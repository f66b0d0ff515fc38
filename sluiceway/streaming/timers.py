"""Release granted rows when the wall clock reaches their grant time.

Pending rows need no per-row timer or copy: they stay in their original ledger partition. Each tick
reads only the few partitions that still have pending rows, and selects the rows whose grant time
falls between the previous tick and the current one.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from threading import Event, RLock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from sluiceway.loads.ledger import GrantLedger
from sluiceway.sources.folders import Folder, VersionedTable, read_folders
from sluiceway.streaming.batches import RETAINED_VERSIONS, start_foreach_batch

TICK_INTERVAL = "1 second"
# Compact pending rows once they span more partitions than this, so a backlog doesn't slow each tick.
MAX_WAITING_PARTS = 16

_MERGED = "merged"
_POLL_SECONDS = 0.05


def now_ms() -> int:
    """Return the wall-clock time in epoch milliseconds."""
    return time.time_ns() // 1_000_000


@dataclass(frozen=True)
class _ReleaseProgress:
    """Checkpoint saved with release ``number``.

    All rows due by ``through_ms`` in batches before ``next_batch`` have been released. ``waiting``
    maps each partition with pending rows, including the compacted one, to its latest grant time.
    """

    number: int = -1
    through_ms: int = 0
    next_batch: int = 0
    waiting: dict[str, int] = field(default_factory=dict)
    merged_version: int = -1


class WallClockRelease:
    """Releases each row of a ledger once, at the first tick at or after its ``grant_ms``.

    Runs alongside the stream that writes the ledger and keeps running when the input is idle.
    Pending rows survive a restart. Backfilled rows are not released.

    Args:
        ledger: The grant ledger, partitioned by batch.
        folder: The directory for released rows and checkpoints.
        send: Callback that receives each release's rows and ID. Delivery is at-least-once: the
            last release may be redelivered after a crash.
    """

    def __init__(
        self,
        ledger: GrantLedger,
        folder: Folder,
        send: Callable[[DataFrame, int], object] | None = None,
    ) -> None:
        self._ledger = ledger
        self._folder = folder
        self._send = send
        self._releases = folder / "released"
        self._merged = VersionedTable(folder / "held", ledger.schema, RETAINED_VERSIONS)
        self._schema = StructType(
            [*ledger.schema, StructField("released_ms", LongType())]
        )
        self._lock = RLock()
        self._last = self._releases.published_in_a_row("release") - 1
        self.checked_ms = self._progress().through_ms

    @contextmanager
    def ticking(self) -> Iterator[StreamingQuery]:
        """Run ticks in the background until the context exits, letting an in-flight tick finish."""
        stop_event = Event()

        def on_trigger(_batch_df: DataFrame, _batch_id: int) -> None:
            with self._lock:
                if not stop_event.is_set():
                    self.tick()

        ticks_df = self._folder.spark.readStream.load(
            format="rate", rowsPerSecond=1, numPartitions=1
        )
        query = start_foreach_batch(
            ticks_df, self._folder, on_trigger, interval=TICK_INTERVAL
        )
        try:
            yield query
        finally:
            with self._lock:
                stop_event.set()
            query.stop()

    def tick(self) -> None:
        """Release all granted rows that are due and advance ``checked_ms`` to the current time."""
        with self._lock:
            progress = self._progress()
            self._deliver(progress.number)
            now = max(now_ms(), progress.through_ms)
            new_batches, next_batch_id = self._batches_from(progress.next_batch)
            due_df = self._held(progress, new_batches).where(F.col("grant_ms") <= now)
            if (
                next_batch_id > progress.next_batch
                or progress.waiting
                and not due_df.isEmpty()
            ):
                pending, merged_version = self._compacted(progress)
                pending = {
                    partition: last_ms
                    for partition, last_ms in (pending | new_batches).items()
                    if last_ms > now
                }
                new_progress = _ReleaseProgress(
                    progress.number + 1, now, next_batch_id, pending, merged_version
                )
                self._releases.part("release", new_progress.number).publish(
                    due_df.withColumn("released_ms", F.lit(now).cast("long")),
                    notes={"progress": asdict(new_progress), "rows": F.count("*")},
                )
                self._deliver(new_progress.number)
            self.checked_ms = now

    def wait(self, query: StreamingQuery, until_ms: int | None = None) -> None:
        """Block until a new tick reaches ``until_ms`` or, if it is omitted, leaves no rows pending."""
        min_tick_ms = max(now_ms() + 1, until_ms or 0)
        while not query.awaitTermination(_POLL_SECONDS):
            with self._lock:
                if self.checked_ms >= min_tick_ms and (
                    until_ms or not self._progress().waiting
                ):
                    return

    def released(self) -> DataFrame:
        """Return the rows released so far, each once, with the ``released_ms`` of its tick."""
        return self._releases.read(self._schema)

    def held(self) -> DataFrame:
        """Return the granted rows still pending release."""
        progress = self._progress()
        return self._held(progress, self._batches_from(progress.next_batch)[0])

    def _progress(self) -> _ReleaseProgress:
        while self._releases.part("release", self._last + 1).is_published():
            self._last += 1
        metadata = self._releases.part("release", self._last).notes()
        return (
            _ReleaseProgress(**metadata["progress"]) if metadata else _ReleaseProgress()
        )

    def _batches_from(self, batch_id: int) -> tuple[dict[str, int], int]:
        """Return the latest grant time per stored batch from ``batch_id`` on, and the next batch ID."""
        last_grant_by_batch = {}
        while (metadata := self._ledger.notes(batch_id)) is not None:
            if metadata["last_grant_ms"] is not None:
                last_grant_by_batch[str(batch_id)] = metadata["last_grant_ms"]
            batch_id += 1
        return last_grant_by_batch, batch_id

    def _held(
        self, progress: _ReleaseProgress, new_batches: Iterable[str] = ()
    ) -> DataFrame:
        def read_partitions(partitions: Iterable[str]) -> DataFrame:
            merged_folder = self._merged.folder(progress.merged_version)
            folders = [
                merged_folder if p == _MERGED else self._ledger.part(p)
                for p in partitions
            ]
            return read_folders(self._folder.spark, folders, self._ledger.schema)

        pending_df = read_partitions(progress.waiting).where(
            F.col("grant_ms") > progress.through_ms
        )
        return pending_df.union(read_partitions(new_batches))

    def _compacted(self, progress: _ReleaseProgress) -> tuple[dict[str, int], int]:
        """Compact pending partitions if there are too many; return them and the merged version."""
        if len(progress.waiting) <= MAX_WAITING_PARTS:
            return progress.waiting, progress.merged_version
        # Sort by grant time so that Parquet min/max statistics let a tick skip rows that aren't due.
        self._merged.publish(
            progress.number, self._held(progress).sortWithinPartitions("grant_ms")
        )
        return {_MERGED: max(progress.waiting.values())}, progress.number

    def _deliver(self, release_id: int) -> None:
        partition = self._releases.part("release", release_id)
        sent_marker = partition / "_sent"
        if self._send and release_id >= 0 and not sent_marker.exists():
            if partition.notes()["rows"]:
                self._send(partition.read(self._schema), release_id)
            sent_marker.create()
