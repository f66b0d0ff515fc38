"""Audits of the live service's replies and logs, and data quality checks on the input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluiceway.reports import quality, replies, service_log
from sluiceway.service.grants import grant_requests
from sluiceway.sources.scratch import scratch_folder
from sluiceway.sources.tables import read_request_log, read_table


def reply_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request id's replies as missing, duplicate, unexpected, orphaned or correct."""
    observed = read_table(spark, data_dir, "observed_replies")
    return replies.reconcile_requests_with_replies(
        read_request_log(spark, data_dir), observed
    )


def reply_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the times at which the live service exceeded a client's rate limit."""
    observed = read_table(spark, data_dir, "observed_replies")
    return replies.find_limit_violations(
        observed, read_table(spark, data_dir, "service_restarts")
    )


def reply_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly lag between computed grant times and the live service's replies."""
    observed = read_table(spark, data_dir, "observed_replies")
    return replies.compute_hourly_reply_lag(
        grant_requests(read_request_log(spark, data_dir)), observed
    )


def reply_latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail reply latency per quota type and cluster."""
    observed = read_table(spark, data_dir, "observed_replies")
    return replies.estimate_latency_percentiles(
        read_request_log(spark, data_dir), observed
    )


def parse_service_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse decisions from the text log, write them to a table, and return it."""
    decisions = service_log.parse_logged_decisions(
        read_table(spark, data_dir, "service_log")
    )
    return (scratch_folder(spark, "service-log") / "decisions").publish(decisions)


def service_log_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute actual wait times by matching the log's incoming and granted lines."""
    decisions = service_log.parse_logged_decisions(
        read_table(spark, data_dir, "service_log")
    )
    return service_log.compute_logged_waits(decisions)


def service_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the startup status and activity of each service run."""
    return service_log.summarize_runs(read_table(spark, data_dir, "service_log"))


def envelope_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets and duplicate records in each partition of the captured topic."""
    return quality.audit_offsets(read_table(spark, data_dir, "request_envelopes"))


def unrouted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message keys with no matching policy and suggest the likely intended key."""
    policies = read_table(spark, data_dir, "quota_policies")
    return quality.unrouted_keys(read_request_log(spark, data_dir), policies)


def request_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing fields, invalid deadlines, late rows and duplicates per source cluster."""
    return quality.compute_log_quality_metrics(read_request_log(spark, data_dir))


def expiry_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages and clock skew from runs of expired requests within a cluster."""
    return quality.detect_expiry_incidents(read_request_log(spark, data_dir))
