"""Current per-client limits, maintained from a change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.operators.latest import latest_rows
from sluiceway.session import run_concurrently
from sluiceway.sources.folders import Folder, VersionedTable
from sluiceway.sources.schemas import LIMIT_CHANGES_SCHEMA

_LIMIT_KEY = ("client_id", "request_key")
_RETAINED_VERSIONS = 3


def invalid_reason() -> Column:
    """Return the reason a change is invalid, or null for a delete or a valid limit."""
    burst, period = F.col("burst"), F.col("period_ms")
    return (
        F.when(F.col("removed"), None)
        .when(burst.isNull() | period.isNull(), "missing_limit")
        .when((burst < 1) | (period < 1), "limit_below_one")
    )


def get_current_limits(changes: DataFrame) -> DataFrame:
    """Return the active limits after applying the entire change feed."""
    return _select_active_limits(_winners(changes))


def _winners(changes: DataFrame) -> DataFrame:
    valid_changes = changes.where(invalid_reason().isNull())
    return latest_rows(valid_changes, _LIMIT_KEY, ["changed_at", "change_id"])


def _select_active_limits(latest_changes: DataFrame) -> DataFrame:
    return latest_changes.where(~F.col("removed")).select(
        *_LIMIT_KEY, "burst", "period_ms", "change_id"
    )


class LimitTable:
    """A persisted limits table that applies changes idempotently and in any order.

    The table keeps the latest change per client and key. Deletes are retained as tombstones so that
    an older, late-arriving change cannot restore a deleted limit. Each load writes only its own
    latest changes, which are merged with earlier ones on read or during periodic compaction.
    """

    def __init__(self, folder: Folder) -> None:
        self._winners = VersionedTable(
            folder / "limits", LIMIT_CHANGES_SCHEMA, _RETAINED_VERSIONS, _winners
        )
        self._quarantine = folder / "quarantine"

    def apply(self, changes: DataFrame) -> None:
        """Upsert and delete limits, and quarantine invalid changes."""
        invalid_changes = (
            changes.withColumn("reason", invalid_reason())
            .where(F.col("reason").isNotNull())
            .distinct()
            .join(self.quarantined(), "change_id", "anti")
        )
        version = max(self._winners.numbers(), default=-1) + 1
        run_concurrently(
            changes.sparkSession,
            lambda: self._quarantine.next_part("load").publish(invalid_changes),
            lambda: self._winners.publish_changes(version, _winners(changes)),
        )

    def limits(self) -> DataFrame:
        """Return the active limits, each with the ``change_id`` that set it."""
        return _select_active_limits(self._winners.current())

    def superseded(self) -> list[Folder]:
        """Return the superseded versions left by earlier runs, which are safe to delete."""
        return self._winners.superseded()

    def quarantined(self) -> DataFrame:
        """Return the deduplicated invalid changes, each with its ``reason``."""
        return self._quarantine.read(f"{LIMIT_CHANGES_SCHEMA}, reason STRING")
