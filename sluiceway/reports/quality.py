"""Data quality checks for offset gaps, unknown keys, invalid fields, outages and clock skew."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.aggregates import sum_columns
from sluiceway.functions.times import DAY_MS, MINUTE_MS, floor_div
from sluiceway.operators.joins import broadcast_if_small
from sluiceway.operators.slices import SlicePlan, running_max, with_running_aggregates
from sluiceway.rules import DEFAULT_RULES, Rules
from sluiceway.service.admission import is_expired, is_late_arriving, route_requests
from sluiceway.service.envelopes import RECORD_ID_COLUMNS
from sluiceway.sources.scratch import materialize


def audit_offsets(envelopes_df: DataFrame) -> DataFrame:
    """Count duplicate records and offset gaps per partition of the captured topic."""
    offset, gap = F.col("msg_offset"), F.col("gap")
    slice_plan = SlicePlan.plan(envelopes_df, ["msg_partition"], ["msg_offset"])
    records_df = envelopes_df.groupBy(*RECORD_ID_COLUMNS).agg(
        (F.count("*") - 1).alias("copies")
    )
    return (
        slice_plan.scan(
            slice_plan.label(records_df),
            {"previous": running_max(offset, inclusive=False)},
        )
        .withColumn("gap", F.coalesce(offset - F.col("previous") - 1, F.lit(0)))
        .groupBy("msg_partition")
        .agg(
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.count("*").alias("records"),
            *sum_columns("copies"),
            F.count_if(gap > 0).alias("gaps"),
            F.sum(gap).alias("missing"),
            F.max(gap).alias("longest_gap"),
        )
    )


def unrouted_keys(requests_df: DataFrame, policies_df: DataFrame) -> DataFrame:
    """Summarize the request keys that match no policy and therefore never get a reply.

    ``likely_key`` is the policy key that matches after trimming spaces and lowercasing ASCII.
    """
    policy_keys_df = broadcast_if_small(
        policies_df.select(F.col("request_key").alias("likely_key"))
    )
    key = F.col("request_key")
    policy_key = F.col("likely_key")
    normalized_key = F.translate(
        F.trim(key), string.ascii_uppercase, string.ascii_lowercase
    )
    per_sender_df = (
        requests_df.join(policy_keys_df, key == policy_key, "anti")
        .groupBy(key, "client_id", "source_cluster")
        .agg(
            F.count("*").alias("requests"),
            F.min("arrival_ms").alias("first_ms"),
            F.max("arrival_ms").alias("last_ms"),
        )
    )
    per_key_df = per_sender_df.groupBy(key).agg(
        *sum_columns("requests"),
        F.count_distinct("client_id").alias("clients"),
        F.count_distinct("source_cluster").alias("clusters"),
        F.min("first_ms").alias("first_arrival_ms"),
        F.max("last_ms").alias("last_arrival_ms"),
    )
    return per_key_df.join(policy_keys_df, normalized_key == policy_key, "left")


def compute_log_quality_metrics(requests_df: DataFrame) -> DataFrame:
    """Count missing fields, out-of-range deadlines, late rows and duplicates per source cluster.

    ``twins`` counts duplicates: rows that repeat another row's key, client, arrival and deadline.
    """
    arrival = F.col("arrival_ms")
    deadline = F.col("expires_at_ms")
    grouped_df = requests_df.groupBy(
        "source_cluster", "request_key", "client_id", arrival, deadline
    ).agg(
        F.count("*").alias("requests"),
        F.count_if(is_late_arriving()).alias("late"),
        F.max("landed_ms").alias("landed_ms"),
    )
    quality_checks = {
        "no_key": F.coalesce("request_key", F.lit("")) == "",
        "no_client": F.col("client_id") == "",
        "no_deadline": deadline.isNull(),
        "wild_deadlines": ~deadline.between(arrival - DAY_MS, arrival + DAY_MS),
    }
    return grouped_df.groupBy("source_cluster").agg(
        *sum_columns("requests"),
        *(
            F.sum(F.when(condition, F.col("requests")).otherwise(0)).alias(name)
            for name, condition in quality_checks.items()
        ),
        *sum_columns("late"),
        F.sum(F.col("requests") - 1).alias("twins"),
        F.max(F.col("landed_ms") - arrival).alias("max_landing_delay_ms"),
    )


def detect_expiry_incidents(
    requests_df: DataFrame,
    gap_ms: int = MINUTE_MS,
    min_expired: int = 5,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Sessionize each cluster's expired requests into incidents and count the traffic during each.

    Consecutive expired requests in an incident are at most ``gap_ms`` apart. With time buckets of
    ``gap_ms``, incidents can neither share nor skip a bucket, so they are detected from one row per
    bucket, and each request matches at most one incident in an equi-join.
    """
    arrival = F.col("arrival_ms")
    has_expired = is_expired(grace_ms=rules.grace_ms)
    incident_keys = ["source_cluster", "start_ms"]
    bucket_keys = ["source_cluster", "step"]
    routed_df = (
        route_requests(requests_df, rules.policies)
        .where(F.col("source_cluster").isNotNull())
        .withColumn("step", floor_div(arrival, gap_ms))
    )
    buckets_df = (
        routed_df.where(has_expired)
        .groupBy(*bucket_keys)
        .agg(F.min(arrival).alias("first_ms"), F.max(arrival).alias("last_ms"))
    )
    is_same_incident = F.coalesce(
        F.col("first_ms") - F.col("previous_ms") <= gap_ms, F.lit(False)
    )
    sessionized_df = with_running_aggregates(
        materialize(buckets_df),
        ["source_cluster"],
        ["step"],
        {"previous_ms": running_max(F.col("last_ms"), inclusive=False)},
        {"start_ms": running_max(F.when(~is_same_incident, F.col("first_ms")))},
    )
    incident_ends_df = sessionized_df.groupBy(*incident_keys).agg(
        F.max("last_ms").alias("end_ms")
    )
    return (
        routed_df.join(
            sessionized_df.join(incident_ends_df, incident_keys), bucket_keys
        )
        .where(arrival.between(F.col("start_ms"), F.col("end_ms")))
        .groupBy(*incident_keys, "end_ms")
        .agg(
            F.count_if(has_expired).alias("expired"),
            F.count_distinct(F.when(has_expired, F.col("client_id"))).alias("clients"),
            F.count("*").alias("requests"),
        )
        .where(F.col("expired") >= min_expired)
    )
