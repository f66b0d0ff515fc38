"""Incremental throttling for input that arrives in daily batches or micro-batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluiceway.operators.latest import latest_rows
from sluiceway.operators.throttle import (
    Limiter,
    compute_closing_state,
    grant_schema,
    state_schema,
    throttle,
)
from sluiceway.sources.folders import Folder, VersionedTable
from sluiceway.sources.scratch import scratch_scope


class GrantLedger:
    """A persisted grants table with limiter state saved after each batch.

    Each batch reads only its own rows and the previous state, never earlier grants. It uses the
    batch throttle operator, which handles any input size and splits hot keys. Batches are
    idempotent: rerunning a completed batch is a no-op, and rerunning an interrupted one finishes it.

    Args:
        folder: The parent folder of ``grants`` (one partition per batch) and ``state``.
        limiter: The limit to apply.
        schema: The schema of the input rows.
        part_column: The name of the grants table's partition column.
        keep_states: The number of state versions to retain, or None to retain all.
    """

    def __init__(
        self,
        folder: Folder,
        limiter: Limiter,
        schema: StructType,
        part_column: str = "batch",
        keep_states: int | None = None,
    ) -> None:
        self.table = folder / "grants"
        self.schema = grant_schema(schema)
        get_latest_state = partial(latest_rows, keys=limiter.keys, order=["grants"])
        self.state = VersionedTable(
            folder / "state",
            state_schema(schema, limiter),
            keep_states,
            get_latest_state,
        )
        self._limiter = limiter
        self._part_column = part_column

    def part(self, value: object) -> Folder:
        """Return the partition folder for a batch's grants."""
        return self.table.part(self._part_column, value)

    def grant(
        self, batch_id: int, df: DataFrame, part_value: object = None
    ) -> DataFrame:
        """Write and return a batch's grants. The partition value defaults to ``batch_id``."""
        partition = self.part(batch_id if part_value is None else part_value)
        if partition.is_published():
            return partition.read(self.schema)
        metadata = {
            "clock": F.max(self._limiter.time),
            "last_grant_ms": F.max("grant_ms"),
        }
        with scratch_scope():
            return partition.publish(
                throttle(df, self._limiter, self.state.before(batch_id)), (), metadata
            )

    def close(
        self, batch_id: int, grants: DataFrame, horizon: int | None = None
    ) -> None:
        """Commit a batch by saving the limiter states that its grants changed.

        If ``horizon`` is given, it is a watermark: no future row has an earlier timestamp. Only
        limiters still active after it are then saved, and all other state is evicted.
        """
        opening_state = self.state.before(batch_id)
        retain_all = horizon is None
        closing_state = compute_closing_state(
            grants, self._limiter, opening_state, horizon, changed_only=retain_all
        )
        publish_state = self.state.publish_changes if retain_all else self.state.publish
        publish_state(batch_id, closing_state, clock=self.clock(batch_id))

    def notes(self, batch_id: int) -> dict | None:
        """Return a batch's own ``clock`` and ``last_grant_ms``, or None if it isn't stored."""
        return self.part(batch_id).notes()

    def clock(self, batch_id: int) -> int | None:
        """Return the max event time up to and including a granted batch, or None if no rows."""
        metadata = self.notes(batch_id) or {}, self.state.notes_before(batch_id)
        return max(
            (entry["clock"] for entry in metadata if entry.get("clock") is not None),
            default=None,
        )

    def grants(self) -> DataFrame:
        """Return all grants written so far."""
        return self.table.read(self.schema)


def compute_horizon(max_event_time: int | None, max_lateness: int | None) -> int | None:
    """Return the watermark, assuming no row lags ``max_event_time`` by over ``max_lateness``."""
    return (
        None
        if max_event_time is None or max_lateness is None
        else max_event_time - max_lateness
    )
