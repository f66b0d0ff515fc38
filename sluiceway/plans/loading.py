"""Jobs that load a table incrementally and return its final contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.messages import get_header_text, decode_utf8
from sluiceway.loads.corrections import CorrectedGrants
from sluiceway.loads.daily import DailyGrants, write_partitioned_by_day
from sluiceway.loads.limits import LimitTable
from sluiceway.loads.republish import republish
from sluiceway.loads.retention import DecisionLog
from sluiceway.service.admission import is_late_arriving
from sluiceway.service.decisions import build_decision_log
from sluiceway.service.envelopes import (
    RECORD_ID_COLUMNS,
    extract_headers,
    extract_key_and_arrival,
)
from sluiceway.service.grants import (
    decide_requests,
    grant_requests,
    snapshot_limiter_state,
)
from sluiceway.sources.broker import read_requests
from sluiceway.sources.scratch import scratch_folder, scratch_scope
from sluiceway.sources.tables import read_request_log, read_table
from sluiceway.streaming.replay import replaying

# 2030-01-01T00:00:00Z in epoch milliseconds.
SIMULATION_START_MS = 1_893_456_000_000


def daily_grants_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grants incrementally by day, carrying each client's backlog into the next day."""
    output = scratch_folder(spark, "daily-grants")
    with scratch_scope():
        log_dir = scratch_folder(spark, "daily-log") / "requests"
        write_partitioned_by_day(read_request_log(spark, data_dir), log_dir)
        table = DailyGrants(log_dir, output)
        table.catch_up()
    return table.read().select(
        "request_id", "arrival_date", "quota_type", "client_id", "grant_ms", "wait_ms"
    )


def late_request_regrant_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grants for on-time requests, then merge in the late-arriving ones."""
    requests = read_request_log(spark, data_dir)
    table = CorrectedGrants(scratch_folder(spark, "corrected-grants"))
    table.load(requests.where(~is_late_arriving()))
    table.merge(requests.where(is_late_arriving()))
    return table.read().select(
        "request_id",
        "quota_type",
        "client_id",
        "first_grant_ms",
        "grant_ms",
        "merge_action",
    )


def limiter_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot of each limiter's final state for another job to resume from."""
    snapshot = snapshot_limiter_state(grant_requests(read_request_log(spark, data_dir)))
    stored = (scratch_folder(spark, "limiter-state") / "snapshot").publish(snapshot)
    return stored.select(
        "quota_type",
        "client_id",
        "grants",
        "recent_grants_ms",
        "next_free_ms",
        "idle_from_ms",
    )


def limit_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed in batches and return the current limits."""
    table = LimitTable(scratch_folder(spark, "client-limits"))
    with replaying(read_table(spark, data_dir, "limit_changes"), "change_id") as feed:
        for changes in feed.batches():
            table.apply(changes)
    return table.limits()


def decision_log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the decision log in batches, retain the last seven days, and aggregate older days."""
    table = DecisionLog(scratch_folder(spark, "decision-log"))
    with scratch_scope():
        decisions = decide_requests(read_request_log(spark, data_dir))
        with replaying(
            decisions, ("arrival_ms", "request_id"), is_costly=True
        ) as replay:
            for batch_id, batch in enumerate(replay.batches()):
                table.append(batch_id, build_decision_log(batch))
    table.maintain(days_kept=7)
    table.clear_replaced()
    return table.read().drop("source_cluster", "level", "message")


def republish_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the log as a raw 16-partition topic starting in 2030, and read it back."""
    capture = scratch_folder(spark, "republished") / "records"
    republish(
        read_request_log(spark, data_dir), capture, SIMULATION_START_MS, partitions=16
    )
    return extract_headers(
        extract_key_and_arrival(read_requests(spark, capture.path))
    ).select(
        get_header_text(F.col("headers"), "request_id")
        .cast("long")
        .alias("request_id"),
        *RECORD_ID_COLUMNS,
        "request_key",
        "client_id",
        "source_cluster",
        "arrival_ms",
        decode_utf8(F.col("msg_value")).alias("payload"),
    )
