"""Streaming aggregations that monitor live request traffic.

All monitors use Spark's state store, and their state is evicted as the watermark advances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.times import SECOND_MS, floor_div
from sluiceway.rules import IDENTIFY_POLICY, DEFAULT_RULES, Rules
from sluiceway.service.admission import admit_requests, with_policy
from sluiceway.service.envelopes import RECORD_ID_COLUMNS, extract_key_and_arrival
from sluiceway.streaming.clock import EVENT_TIME_COLUMN, EventClock

# Start session window queries with this config to merge a hot key's sessions before the shuffle.
LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def compute_request_rates(
    envelopes_df: DataFrame, clock: EventClock, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate topic traffic per minute and quota type, deduplicating redelivered records.

    Keys without a policy are counted as ``other``. Deduplication uses an aggregation because,
    unlike ``dropDuplicates``, it combines duplicates before the shuffle. Intended for append mode,
    which emits each minute after its window closes.
    """
    records_df = with_policy(
        extract_key_and_arrival(envelopes_df), rules.policies
    ).select(
        *RECORD_ID_COLUMNS,
        "arrival_ms",
        F.coalesce("quota_type", F.lit("other")).alias("quota_type"),
        F.octet_length("msg_value").alias("size"),
    )
    return (
        clock.watermark(records_df, "arrival_ms")
        .groupBy(
            F.window(EVENT_TIME_COLUMN, "1 minute"), *RECORD_ID_COLUMNS, "quota_type"
        )
        .agg(F.max("size").alias("size"))
        .groupBy("window", "quota_type")
        .agg(
            F.count("msg_offset").alias("records"),
            F.count_if(F.col("size").isNull()).alias("null_payloads"),
            F.sum(F.coalesce("size", F.lit(0))).alias("payload_bytes"),
        )
        .where(F.col("records") > 0)
        .select(clock.epoch_ms("window.start").alias("minute_ms"), "*")
        .drop("window")
    )


def detect_overloads(
    requests_df: DataFrame,
    clock: EventClock,
    rules: Rules = DEFAULT_RULES,
    window_ms: int = 10 * SECOND_MS,
    slide_ms: int = 5 * SECOND_MS,
) -> DataFrame:
    """Return the sliding windows in which a client's request count exceeds its rate limit.

    Intended for update mode, which emits an alert as soon as the count exceeds the capacity.
    """
    capacity = floor_div(F.col("burst").cast("long") * window_ms, F.col("period_ms"))
    window = F.window(
        EVENT_TIME_COLUMN, f"{window_ms} milliseconds", f"{slide_ms} milliseconds"
    )
    admitted_df = admit_requests(requests_df, rules).select(
        "quota_type", "client_id", "arrival_ms", capacity.alias("capacity")
    )
    return (
        clock.watermark(admitted_df, "arrival_ms")
        .groupBy(window, "quota_type", "client_id", "capacity")
        .agg(F.count("*").alias("requests"))
        .select(
            "quota_type",
            "client_id",
            clock.epoch_ms("window.start").alias("window_start_ms"),
            "requests",
            (F.col("requests") - F.col("capacity")).alias("excess"),
        )
        .where(F.col("excess") > 0)
    )


def detect_reconnect_storms(
    requests_df: DataFrame,
    clock: EventClock,
    request_key: str = IDENTIFY_POLICY.request_key,
    gap_ms: int = 10 * SECOND_MS,
    min_requests: int = 5,
) -> DataFrame:
    """Return per-client sessions of ``min_requests`` or more requests at most ``gap_ms`` apart.

    Includes expired requests. Intended for append mode, which emits a storm after it ends.
    """
    attempts_df = requests_df.where(F.col("request_key") == request_key).select(
        "client_id", "source_cluster", "arrival_ms"
    )
    return (
        clock.watermark(attempts_df, "arrival_ms")
        .groupBy(
            F.session_window(EVENT_TIME_COLUMN, _format_inclusive_session_gap(gap_ms)),
            "client_id",
        )
        .agg(
            F.min("arrival_ms").alias("start_ms"),
            F.max("arrival_ms").alias("end_ms"),
            F.count("arrival_ms").alias("requests"),
            F.size(F.collect_set("source_cluster")).cast("long").alias("clusters"),
        )
        .where(F.col("requests") >= min_requests)
        .drop("session_window")
    )


def detect_reply_timeouts(
    requests_df: DataFrame,
    replies_df: DataFrame,
    clock: EventClock,
    rules: Rules = DEFAULT_RULES,
    timeout_ms: int = 30 * SECOND_MS,
) -> DataFrame:
    """Return admitted requests that get no reply within ``timeout_ms`` after arrival.

    Requests and replies are sessionized by request ID, with the timeout as the session gap. If a
    request's session contains any reply at or after its arrival, the first such reply was on time.
    Unlike a stream-stream join, this combines the replies for an ID before the shuffle and keeps
    one state row for them. Intended for append mode, which emits a request once the watermarks of
    both streams have passed its timeout.
    """
    admitted_df = admit_requests(requests_df, rules).select(
        "request_id", "quota_type", "client_id", "source_cluster", "arrival_ms"
    )
    reply_times_df = replies_df.where(F.col("request_id").isNotNull()).select(
        "request_id", "reply_ms"
    )
    events_df = clock.watermark(admitted_df, "arrival_ms").unionByName(
        clock.watermark(reply_times_df, "reply_ms"), allowMissingColumns=True
    )
    arrival_ms = F.col("arrival_ms")
    return (
        events_df.groupBy(
            F.session_window(
                EVENT_TIME_COLUMN, _format_inclusive_session_gap(timeout_ms)
            ),
            "request_id",
        )
        .agg(
            *(
                F.max(name).alias(name)
                for name in (*admitted_df.columns[1:], "reply_ms")
            )
        )
        .where(
            arrival_ms.isNotNull()
            & F.coalesce(F.col("reply_ms") < arrival_ms, F.lit(True))
        )
        .select(*admitted_df.columns, (arrival_ms + timeout_ms).alias("timeout_ms"))
    )


def _format_inclusive_session_gap(duration_ms: int) -> str:
    """Format a session gap that includes rows up to and including ``duration_ms`` later."""
    return f"{duration_ms * 1000 + 500} microseconds"
