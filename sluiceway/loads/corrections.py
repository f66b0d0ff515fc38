"""A grants table that supports merging late-arriving requests."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluiceway.functions.times import utc_date
from sluiceway.operators.joins import join_lookup
from sluiceway.operators.latest import latest_rows
from sluiceway.operators.slices import SlicePlan
from sluiceway.operators.throttle import throttle
from sluiceway.rules import DEFAULT_RULES, Rules
from sluiceway.service.admission import admit_requests
from sluiceway.service.grants import CLIENT_LIMITER, QUOTA_KEYS, grant_requests
from sluiceway.sources.folders import Folder
from sluiceway.sources.scratch import materialize, scratch_folder, scratch_scope

_GRANTS_SCHEMA = """
    request_id BIGINT, quota_type STRING, client_id STRING, arrival_ms BIGINT, burst INT,
    period_ms BIGINT, first_grant_ms BIGINT, grant_ms BIGINT
"""

# Replay stored grants through the limiter in their original order, at their stored grant times.
_REGRANT_LIMITER = replace(CLIENT_LIMITER, time="not_before_ms", served_by="arrival_ms")


class CorrectedGrants:
    """A grants table equivalent to a full recompute over all requests loaded or merged so far.

    The initial load is immutable. A merge writes only inserted or updated rows, which supersede
    earlier rows with the same ``request_id``. The initial load is partitioned by arrival date, so a
    merge skips files whose grants expired before the incoming requests arrived.
    """

    def __init__(self, folder: Folder, rules: Rules = DEFAULT_RULES) -> None:
        self._first_load = folder / "first_load"
        self._changes = folder / "changes"
        self._rules = rules
        self._columns = StructType.fromDDL(_GRANTS_SCHEMA).names

    def exists(self) -> bool:
        """Return whether any data has been loaded or merged."""
        return self._first_load.exists() or self._changes.exists()

    @scratch_scope()
    def load(self, requests: DataFrame) -> None:
        """Run the initial load, preserving the original grant times in ``first_grant_ms``."""
        if self.exists():
            raise FileExistsError(
                "the table has rows already; merge further requests into it"
            )
        grants = grant_requests(requests, self._rules)
        initial_grants = grants.withColumn("first_grant_ms", F.col("grant_ms"))
        dated_grants = initial_grants.select(
            *self._columns, utc_date("arrival_ms").alias("arrival_date")
        )
        self._first_load.publish(dated_grants, partition_by=["arrival_date"])

    @scratch_scope()
    def merge(self, requests: DataFrame) -> None:
        """Insert grants for new requests and update the existing grants they delay."""
        admitted = admit_requests(requests, self._rules)
        common_columns = [name for name in self._columns if name in admitted.columns]
        staging = scratch_folder(requests.sparkSession, "merge") / "admitted"
        lookback_start = F.min(F.col("arrival_ms") - F.col("period_ms"))
        incoming = staging.publish(
            admitted.select(common_columns), notes={"earliest_ms": lookback_start}
        )
        existing = self.read().where(
            F.col("grant_ms") > F.lit(staging.notes()["earliest_ms"])
        )
        new_requests = materialize(incoming.join(existing, "request_id", "anti"))
        if new_requests.isEmpty():
            return
        # Detect hot keys once and reuse the slice plan for both the lookup join and the limiter.
        combined = existing.unionByName(new_requests, allowMissingColumns=True)
        slice_plan = SlicePlan.plan(
            combined, _REGRANT_LIMITER.keys, _REGRANT_LIMITER.order
        )
        queue = (
            _find_affected_grants(existing, new_requests, slice_plan)
            .unionByName(new_requests, allowMissingColumns=True)
            .select(self._columns)
            .withColumnRenamed("grant_ms", "stored_grant_ms")
            .withColumn("not_before_ms", F.coalesce("stored_grant_ms", "arrival_ms"))
        )
        # The limiter only scans its input twice when it has to split a hot key.
        if slice_plan.heavy_keys:
            queue = materialize(queue)
        regranted = throttle(queue, _REGRANT_LIMITER, slices=slice_plan)
        upserts = regranted.where(
            ~F.col("grant_ms").eqNullSafe(F.col("stored_grant_ms"))
        )
        self._changes.next_part("merge").publish(upserts.select(self._columns))

    def read(self) -> DataFrame:
        """Return the current grants, with ``merge_action`` relative to the initial load."""
        current = self._first_load.read(_GRANTS_SCHEMA)
        if self._changes.exists():
            changes = self._changes.read(f"{_GRANTS_SCHEMA}, merge INT")
            latest_changes = latest_rows(changes, ["request_id"], ["merge"]).drop(
                "merge"
            )
            current = current.join(changes, "request_id", "anti").unionByName(
                latest_changes
            )
        first_grant_ms = F.col("first_grant_ms")
        action = (
            F.when(first_grant_ms.isNull(), "inserted")
            .when(first_grant_ms != F.col("grant_ms"), "updated")
            .otherwise("unchanged")
        )
        return current.withColumn("merge_action", action)


def _find_affected_grants(
    existing: DataFrame, new_requests: DataFrame, slice_plan: SlicePlan
) -> DataFrame:
    """Return the existing grants that can delay, or be delayed by, a new request.

    Grants at least a full period before the client's earliest new arrival can do neither. The rest
    already satisfy the limit, so the limiter only moves those that conflict with a new request.
    """
    first_arrivals = materialize(
        new_requests.groupBy(*QUOTA_KEYS).agg(F.min("arrival_ms").alias("since_ms"))
    )
    is_affected = F.col("grant_ms") + F.col("period_ms") > F.col("since_ms")
    return join_lookup(
        existing, first_arrivals, QUOTA_KEYS, spread_by=slice_plan
    ).where(is_affected)
