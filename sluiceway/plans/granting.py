"""Jobs that apply admission rules and rate limits to the decoded request log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.messages import decode_utf8
from sluiceway.loads.limits import get_current_limits
from sluiceway.operators.throttle import Limiter, throttle, throttle_timestamps
from sluiceway.rules import GLOBAL_POLICY, IDENTIFY_POLICY, Rules
from sluiceway.service import admission, grants, replies
from sluiceway.service.decisions import build_decision_log
from sluiceway.service.grants import GRANT_COLUMNS
from sluiceway.sources import broker
from sluiceway.sources.scratch import scratch_folder
from sluiceway.sources.tables import read_request_log, read_table

# Rate limit per cluster and message key, including keys that the service does not recognize.
CLUSTER_RATE_LIMITER = Limiter(
    keys=("source_cluster", "request_key"),
    time="arrival_ms",
    tiebreak=("request_id",),
    burst=20,
    period=2500,
)
CLUSTER_TRAFFIC_COLUMNS = ("request_id", "source_cluster", "request_key", "arrival_ms")

_REQUEST_COLUMNS = ("request_id", "quota_type", "client_id")


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that match a policy, along with that policy's limit."""
    policies = read_table(spark, data_dir, "quota_policies")
    routed = admission.route_requests(read_request_log(spark, data_dir), policies)
    return routed.select(*_REQUEST_COLUMNS, "burst", "period_ms")


def drop_expired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that had not expired on arrival, regardless of message key."""
    return admission.drop_expired(read_request_log(spark, data_dir)).drop("landed_ms")


def quota_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's grant time and wait time using the policy table."""
    policies = read_table(spark, data_dir, "quota_policies")
    granted = grants.grant_by_policy_table(read_request_log(spark, data_dir), policies)
    return granted.select(*GRANT_COLUMNS)


def global_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grants under the global limit of 50 per second per client."""
    granted = grants.grant_requests(
        read_request_log(spark, data_dir), Rules((GLOBAL_POLICY,))
    )
    return granted.select(*GRANT_COLUMNS)


def identify_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grants under the identify limit of one every five seconds per client."""
    granted = grants.grant_requests(
        read_request_log(spark, data_dir), Rules((IDENTIFY_POLICY,))
    )
    return granted.select(*GRANT_COLUMNS)


def client_limit_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grants using each client's current limit, falling back to the default."""
    limits = get_current_limits(read_table(spark, data_dir, "limit_changes"))
    granted = grants.grant_by_client_limits(read_request_log(spark, data_dir), limits)
    return granted.select(
        *_REQUEST_COLUMNS, "burst", "period_ms", "grant_ms", "wait_ms"
    )


def deadline_aware_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grants, shedding requests that would expire while queued."""
    requests = read_request_log(spark, data_dir).drop("source_cluster", "landed_ms")
    decisions = grants.grant_or_shed(requests)
    return decisions.select(
        *_REQUEST_COLUMNS, "arrival_ms", "outcome", "grant_ms", "wait_ms"
    )


def restart_reset_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grants assuming that restarts reset limiter state and drop queued requests."""
    restarts = read_table(spark, data_dir, "service_restarts")
    decisions = grants.grant_across_restarts(
        read_request_log(spark, data_dir), restarts
    )
    return decisions.select(
        *_REQUEST_COLUMNS, "arrival_ms", "run_start_ms", "grant_ms", "lost"
    )


def throttle_cluster_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle the entire request log by cluster and message key."""
    throttled = throttle(read_request_log(spark, data_dir), CLUSTER_RATE_LIMITER)
    return throttled.select(*CLUSTER_TRAFFIC_COLUMNS, "grant_ms", "wait_ms")


def throttle_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle a generic event table to three events per user in any 24 hours."""
    events = read_table(spark, data_dir, "events").where(
        "user_id IS NOT NULL AND ts IS NOT NULL"
    )
    return throttle_timestamps(
        events, ["user_id"], "ts", ["event_id"], 3, timedelta(hours=24)
    )


def decision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per service decision, with its log level and message."""
    return build_decision_log(grants.decide_requests(read_request_log(spark, data_dir)))


def build_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the broker reply for each granted request, with binary fields decoded as text."""
    headers = F.transform(
        "headers", lambda h: F.concat_ws("=", h["key"], decode_utf8(h["value"]))
    )
    return _build_responses_from_log(spark, data_dir).select(
        *(decode_utf8(F.col(name)).alias(name) for name in ("key", "value")),
        F.array_join(headers, ", ").alias("headers"),
    )


def write_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the replies to a dedicated directory, then read them back and parse them."""
    outbox = scratch_folder(spark, "responses") / "replies"
    broker.write_responses(_build_responses_from_log(spark, data_dir), outbox.path)
    return replies.parse_responses(outbox.read(replies.REPLY_SCHEMA))


def _build_responses_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return replies.build_responses(
        grants.grant_requests(read_request_log(spark, data_dir))
    )
