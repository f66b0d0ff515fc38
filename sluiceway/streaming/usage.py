"""Usage aggregates per client and quota type, updated incrementally from the request stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluiceway.rules import DEFAULT_RULES, Rules
from sluiceway.service.admission import is_expired, route_requests
from sluiceway.sources.folders import Folder, VersionedTable
from sluiceway.streaming.batches import RETAINED_VERSIONS, start_foreach_batch


class ClientUsage:
    """Counts each request exactly once, regardless of arrival order.

    The table version is the ID of the last committed batch, so a batch replayed after a restart is
    not double-counted. Each batch writes only its own aggregates per client and quota type. These
    deltas are merged on read and during periodic compaction.
    """

    def __init__(
        self, requests: DataFrame, folder: Folder, rules: Rules = DEFAULT_RULES
    ) -> None:
        self._usage = route_requests(requests, rules.policies).select(
            "quota_type",
            "client_id",
            F.lit(1).cast("long").alias("requests"),
            is_expired(grace_ms=rules.grace_ms).cast("long").alias("expired"),
            F.col("arrival_ms").alias("first_arrival_ms"),
            F.col("arrival_ms").alias("last_arrival_ms"),
            F.col("request_id").alias("last_request_id"),
            F.col("source_cluster").alias("last_cluster"),
        )
        self._folder = folder
        self._table = VersionedTable(
            folder / "usage", self._usage.schema, RETAINED_VERSIONS, _aggregate_usage
        )

    def start(self) -> StreamingQuery:
        """Start upserting micro-batches, or resume from the checkpoint."""
        return start_foreach_batch(self._usage, self._folder, self._upsert)

    def read(self) -> DataFrame:
        """Return current usage. ``last_cluster`` is the source cluster of the latest request."""
        return self._table.current().drop("last_request_id")

    def _upsert(self, usage: DataFrame, batch_id: int) -> None:
        self._table.publish_changes(batch_id, _aggregate_usage(usage))


def _aggregate_usage(usage: DataFrame) -> DataFrame:
    latest_request = F.max(
        F.struct("last_arrival_ms", "last_request_id", "last_cluster")
    )
    aggregated_df = usage.groupBy("quota_type", "client_id").agg(
        F.sum("requests").alias("requests"),
        F.sum("expired").alias("expired"),
        F.min("first_arrival_ms").alias("first_arrival_ms"),
        latest_request.alias("last"),
    )
    return aggregated_df.select("*", "last.*").drop("last")
