"""Wait time and backlog reports, and what-if analyses of alternative limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluiceway.reports import backlog, clusters, tuning, waiting
from sluiceway.service.grants import decide_requests, grant_requests
from sluiceway.sources.tables import read_request_log

CANDIDATE_BURSTS = {"global": (25, 50, 100, 200), "identify": (1, 2, 4, 16)}
CANDIDATE_GRACE_PERIODS_MS = (0, 1000, 5000, 10_000, 60_000)
MAX_ACCEPTABLE_WAIT_MS = 5000


def _compute_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    return grant_requests(read_request_log(spark, data_dir))


def client_quota_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize expired, granted, delayed and stale requests per client and quota type."""
    return waiting.summarize_clients(decide_requests(read_request_log(spark, data_dir)))


def daily_outcome_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up outcomes and waits by day, quota type and cluster, with subtotals and a grand total."""
    return waiting.roll_up_outcomes(decide_requests(read_request_log(spark, data_dir)))


def stale_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grants issued after the request's deadline plus the grace period."""
    return waiting.stale_grants(_compute_grants(spark, data_dir))


def wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median, tail and mean wait times per day and quota type."""
    return waiting.wait_percentiles(_compute_grants(spark, data_dir))


def top_delayed_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten clients by total wait time per day and quota type."""
    return waiting.top_delayed_clients(_compute_grants(spark, data_dir))


def quota_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quota utilization and how often the quota was exhausted, per client and minute."""
    return waiting.quota_utilization(_compute_grants(spark, data_dir))


def backlog_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contiguous intervals in which a client had queued requests."""
    return backlog.backlog_episodes(_compute_grants(spark, data_dir))


def queue_depth_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the client's queue depth at each request's arrival."""
    return backlog.compute_queue_depth_on_arrival(_compute_grants(spark, data_dir))


def service_backlog_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-minute timeline of concurrently queued requests across the service."""
    return backlog.build_backlog_timeline(_compute_grants(spark, data_dir))


def cross_cluster_blocking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which clusters delay requests from which other clusters."""
    return clusters.cross_cluster_blocking(_compute_grants(spark, data_dir))


def local_limiter_overshoot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far each client would exceed its limit if clusters throttled independently."""
    return clusters.local_limiter_overshoot(read_request_log(spark, data_dir))


def shared_quota_cluster_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clusters that must use the same service instance because they share clients."""
    return clusters.cluster_groups(read_request_log(spark, data_dir))


def peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each client's period of peak demand."""
    return tuning.peak_demand(read_request_log(spark, data_dir))


def minimal_burst_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each client's minimum burst that keeps every wait within five seconds."""
    return tuning.find_minimal_bursts(
        read_request_log(spark, data_dir), MAX_ACCEPTABLE_WAIT_MS
    )


def burst_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare wait times and wasted grants across burst sizes around the defaults."""
    return tuning.burst_sweep(read_request_log(spark, data_dir), CANDIDATE_BURSTS)


def grace_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dropped requests and wait times across grace periods from 0 to 60 seconds."""
    return tuning.grace_sweep(
        read_request_log(spark, data_dir), CANDIDATE_GRACE_PERIODS_MS
    )


def refill_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sliding log, fixed window and token bucket algorithms for the global limit."""
    return tuning.compare_refill_rules(read_request_log(spark, data_dir))


def resend_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's extra quota usage and wait time caused by resent requests."""
    return tuning.resend_cost(read_request_log(spark, data_dir))
