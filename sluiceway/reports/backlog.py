"""Rate limiter backlog reports. A request is queued during ``[arrival_ms, grant_ms)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.functions.aggregates import sum_columns
from sluiceway.functions.times import MINUTE_MS, floor_to
from sluiceway.operators.slices import (
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from sluiceway.service.grants import QUOTA_KEYS
from sluiceway.sources.scratch import leaves_only_its_result, materialize


def _build_queue_deltas(grants: DataFrame) -> DataFrame:
    """Emit two rows per delayed request: a ``change`` of +1 at arrival and -1 at grant time."""
    enqueue_event = F.struct(
        F.col("arrival_ms").alias("at_ms"), F.lit(1).alias("change")
    )
    dequeue_event = F.struct(
        F.col("grant_ms").alias("at_ms"), F.lit(-1).alias("change")
    )
    return grants.where(F.col("wait_ms") > 0).select(
        "*", F.inline(F.array(enqueue_event, dequeue_event))
    )


@leaves_only_its_result
def backlog_episodes(grants: DataFrame) -> DataFrame:
    """Return each continuous interval with a non-empty queue, per client and quota type."""
    deltas_df = (
        _build_queue_deltas(grants)
        .groupBy(*QUOTA_KEYS, "at_ms")
        .agg(
            *sum_columns("change"),
            F.count_if(F.col("change") > 0).alias("delayed"),
            F.max("wait_ms").alias("wait_ms"),
        )
    )
    was_empty = F.col("waiting") == F.col("change")
    episode_deltas_df = with_running_aggregates(
        materialize(deltas_df),
        QUOTA_KEYS,
        ["at_ms"],
        {"waiting": running_sum(F.col("change"))},
        {"start_ms": running_max(F.when(was_empty, F.col("at_ms")))},
    )
    return episode_deltas_df.groupBy("quota_type", "client_id", "start_ms").agg(
        F.max("at_ms").alias("end_ms"),
        *sum_columns("delayed"),
        F.max("waiting").alias("peak_waiting"),
        F.max("wait_ms").alias("max_wait_ms"),
    )


def compute_queue_depth_on_arrival(grants: DataFrame) -> DataFrame:
    """Compute the client's queue depth and oldest queued request at each request's arrival.

    Grant times are non-decreasing, so the queue spans from the first request granted after the
    arrival up to the request itself. A single reverse scan over arrival and grant events finds
    that first request. Requests with no wait have a queue depth of 0 and skip the scan.
    """
    columns = ("request_id", "quota_type", "client_id", "wait_ms")
    grants = materialize(grants.select(*columns, "arrival_ms", "grant_ms", "position"))
    events = (
        F.struct(
            (-F.col(time_col)).alias("backwards"),
            F.lit(time_col == "grant_ms").alias("is_grant"),
        )
        for time_col in ("arrival_ms", "grant_ms")
    )
    delayed_df = grants.where(F.col("wait_ms") > 0)
    scanned_df = with_running_aggregates(
        delayed_df.select(*columns, "position", F.inline(F.array(*events))),
        QUOTA_KEYS,
        ["backwards", "is_grant", "position"],
        {
            "oldest": running_min(
                F.when(F.col("is_grant"), F.struct("position", "request_id"))
            )
        },
    )
    queue_depth = F.col("position") - F.col("oldest.position")
    queued_df = scanned_df.where(~F.col("is_grant")).select(
        *columns,
        queue_depth.alias("ahead"),
        F.when(queue_depth > 0, F.col("oldest.request_id")).alias("oldest_waiting_id"),
    )
    immediate_df = grants.where(F.col("wait_ms") == 0).select(
        *columns, F.lit(0).alias("ahead")
    )
    return queued_df.unionByName(immediate_df, allowMissingColumns=True)


def build_backlog_timeline(grants: DataFrame) -> DataFrame:
    """Compute the service-wide peak backlog and total wait time for each minute with a backlog."""
    minute = F.col("minute_ms")
    opening_backlog = F.col("opening")
    cumulative_df = with_running_aggregates(
        materialize(_aggregate_deltas_per_minute(grants)),
        [],
        ["minute_ms"],
        {
            "opening": running_sum(F.col("change"), inclusive=False),
            "previous_ms": running_max(minute, inclusive=False),
        },
    ).fillna({"opening": 0})
    # Minutes with no queue events have no row yet, so forward-fill the backlog across them.
    fill_start = F.when(
        opening_backlog > 0, F.col("previous_ms") + MINUTE_MS
    ).otherwise(minute)
    filled_minutes = F.explode(F.sequence(fill_start, minute, F.lit(MINUTE_MS)))
    has_events = (F.col("covered_ms") == minute).cast("long")
    return (
        cumulative_df.withColumn("covered_ms", filled_minutes)
        .select(
            F.col("covered_ms").alias("minute_ms"),
            (opening_backlog + has_events * F.col("peak_change")).alias("peak_waiting"),
            (opening_backlog * MINUTE_MS + has_events * F.col("added_ms")).alias(
                "waited_ms"
            ),
        )
        .where(F.col("waited_ms") > 0)
    )


def _aggregate_deltas_per_minute(grants: DataFrame) -> DataFrame:
    """Aggregate each minute's queue deltas relative to its opening backlog.

    Deltas are pre-aggregated per millisecond, so a window partition has at most 60,000 rows.
    """
    event_time = F.col("at_ms")
    minute = F.col("minute_ms")
    minute_window = Window.partitionBy(minute).orderBy(event_time)
    initial_delta = F.when(F.min(event_time) > minute, 0)
    return (
        _build_queue_deltas(grants)
        .groupBy(event_time)
        .agg(*sum_columns("change"))
        .withColumn("minute_ms", floor_to(event_time, MINUTE_MS))
        .withColumn("so_far", F.sum("change").over(minute_window))
        .groupBy(minute)
        .agg(
            F.greatest(F.max("so_far"), initial_delta).alias("peak_change"),
            F.sum(F.col("change") * (minute + MINUTE_MS - event_time)).alias(
                "added_ms"
            ),
            *sum_columns("change"),
        )
    )
