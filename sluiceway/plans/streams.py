"""Jobs that replay a stored table through a streaming job and return its final output."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluiceway.functions.times import DAY_MS, MINUTE_MS, SECOND_MS, floor_to
from sluiceway.plans.granting import CLUSTER_RATE_LIMITER, CLUSTER_TRAFFIC_COLUMNS
from sluiceway.rules import IDENTIFY_POLICY
from sluiceway.service.admission import admit_requests
from sluiceway.service.envelopes import RECORD_ID_COLUMNS
from sluiceway.service.grants import CLIENT_LIMITER, GRANT_COLUMNS
from sluiceway.service.outcomes import RECORD_ID_SCHEMA
from sluiceway.service.replies import REPLY_SCHEMA, parse_responses
from sluiceway.session import session_settings
from sluiceway.sources.broker import MAX_BATCH_RECORDS
from sluiceway.sources.folders import Folder
from sluiceway.sources.scratch import scratch_folder, scratch_scope
from sluiceway.sources.tables import read_request_log, read_table
from sluiceway.streaming import monitors
from sluiceway.streaming.batches import AppendModeTable, UpdateModeTable, running
from sluiceway.streaming.clock import reporting_late_rows
from sluiceway.streaming.replay import (
    ROWS_PER_STATEFUL_TASK,
    TableReplay,
    run_replays,
    run_replay_with_restart,
    replaying,
)
from sluiceway.streaming.service import QuotaService
from sluiceway.streaming.throttle import ReleasedStream, ThrottledStream
from sluiceway.streaming.timers import WallClockRelease
from sluiceway.streaming.usage import ClientUsage

_TIMESTAMP_ORDER = ("msg_timestamp", *RECORD_ID_COLUMNS)
_ARRIVAL_ORDER = ("arrival_ms", "request_id")
_INGESTION_ORDER = ("landed_ms", "request_id")

_LINGER_MS = 10 * SECOND_MS
_BACKLOG_BATCHES = 4


def quota_service_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the captured records through the quota service and return its replies."""
    with replaying(_read_capture(spark, data_dir), _TIMESTAMP_ORDER) as replay:
        service = QuotaService(
            replay.inbox.path, scratch_folder(spark, "service-stream")
        )
        with running(service.start()) as query:
            run_replays(query, replay)
    return parse_responses(service.read("replies"), RECORD_ID_SCHEMA).drop(
        "has_payload"
    )


def quota_service_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the service while records are still arriving and return its decision log."""
    output_dir = scratch_folder(spark, "service-restart")
    with replaying(_read_capture(spark, data_dir), _TIMESTAMP_ORDER) as replay:
        run_replay_with_restart(
            lambda: QuotaService(replay.inbox.path, output_dir).start(), replay
        )
        return (
            QuotaService(replay.inbox.path, output_dir)
            .read("decisions")
            .drop("level", "message")
        )


def quota_service_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the captured records in wall-clock time and return each reply's send status.

    Folders simulate the two topics. Against the wall clock, only requests with no deadline or a
    far-future one are unexpired. Backlogs take minutes to drain, and the job does not wait for them.
    """
    output_dir = scratch_folder(spark, "service-live")
    with replaying(_read_capture(spark, data_dir), _TIMESTAMP_ORDER) as replay:
        service = QuotaService(replay.inbox.path, output_dir, wall_clock=True)
        sender = service.sender((output_dir / "sent").path)
        with running(service.start()) as service_query, sender.ticking():
            run_replays(service_query, replay)
    return _flush_and_get_send_status(service, sender, output_dir / "sent")


def quota_service_wait_and_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service in wall-clock time across a restart and return each reply's send status.

    The sender keeps running for ten seconds after the last arrival.
    """
    output_dir = scratch_folder(spark, "service-waiting")
    with replaying(_read_capture(spark, data_dir), _TIMESTAMP_ORDER) as replay:
        replay.deliver()
        for is_restart in (False, True):
            service = QuotaService(replay.inbox.path, output_dir, wall_clock=True)
            sender = service.sender((output_dir / "sent").path)
            with (
                running(service.start()) as service_query,
                sender.ticking() as sender_query,
            ):
                service_query.processAllAvailable()
                if is_restart:
                    run_replays(service_query, replay)
                    last_arrival_ms = (
                        service.ledger.grants().agg(F.max("arrival_ms")).first()[0] or 0
                    )
                    sender.wait(sender_query, until_ms=last_arrival_ms + _LINGER_MS)
    return _flush_and_get_send_status(service, sender, output_dir / "sent").drop(
        "source_cluster"
    )


def outage_backlog_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the captured records as the backlog of an outage ending at the last record's timestamp."""
    capture_df = _read_capture(spark, data_dir)
    row_count, end_ms = capture_df.agg(
        F.count("*"), F.max(F.unix_millis("msg_timestamp"))
    ).first()
    batch_size = min(-(-row_count // _BACKLOG_BATCHES) or 1, MAX_BATCH_RECORDS)
    output_dir = scratch_folder(spark, "backlog")
    with scratch_scope():
        input_dir = scratch_folder(spark, "backlog-inbox")
        (input_dir / "piled-up").publish(capture_df)
        service = QuotaService(
            input_dir.path,
            output_dir,
            judged_at_ms=end_ms,
            max_batch_records=batch_size,
        )
        with running(service.start()) as query:
            query.processAllAvailable()
    return service.outcomes().withColumnRenamed("batch", "batch_no")


def throttle_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full request log through a rate limiter keyed by cluster and message key."""
    output_dir = scratch_folder(spark, "throttle-stream")
    traffic_df = read_request_log(spark, data_dir).select(*CLUSTER_TRAFFIC_COLUMNS)
    with replaying(traffic_df, _ARRIVAL_ORDER) as replay:
        throttled = ThrottledStream(
            replay.stream(), CLUSTER_RATE_LIMITER, output_dir, max_lateness=0
        )
        with running(throttled.start()) as query:
            run_replays(query, replay)
    return throttled.grants().select(*CLUSTER_TRAFFIC_COLUMNS, "grant_ms", "wait_ms")


def throttle_stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle requests in ingestion order, queueing late rows behind those already granted."""
    output_dir = scratch_folder(spark, "late-rows")
    limiter = replace(CLIENT_LIMITER, served_by="landed_ms")
    with replaying(_admitted(spark, data_dir, "landed_ms"), _INGESTION_ORDER) as replay:
        throttled = ThrottledStream(replay.stream(), limiter, output_dir)
        with running(throttled.start()) as query:
            run_replays(query, replay)
    return throttled.grants().select(
        "request_id",
        "quota_type",
        "client_id",
        "arrival_ms",
        "grant_ms",
        "wait_ms",
        "is_late",
    )


def release_when_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests released in event time by the end of the log, across a restart."""
    output_dir = scratch_folder(spark, "release")
    with replaying(
        _admitted(spark, data_dir, "source_cluster"), _ARRIVAL_ORDER
    ) as replay:
        throttled = ReleasedStream(
            replay.stream(), CLIENT_LIMITER, output_dir, max_lateness=0
        )
        run_replay_with_restart(throttled.start, replay)
    return throttled.released().select(*GRANT_COLUMNS)


def release_on_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the admitted requests and release each when the wall clock reaches its grant time.

    Processing time is used as the arrival time. Releases continue for ten seconds after the last
    arrival, up to ``until_ms``. Requests still pending at that point have a null ``released_ms``.
    """
    output_dir = scratch_folder(spark, "wall-clock")
    with replaying(
        _admitted(spark, data_dir, "source_cluster"), _ARRIVAL_ORDER
    ) as replay:
        live_df = replay.stream().withColumn(
            "arrival_ms", F.unix_millis(F.current_timestamp())
        )
        throttled = ThrottledStream(
            live_df, CLIENT_LIMITER, output_dir, max_lateness=MINUTE_MS
        )
        timers = throttled.on_wall_clock()
        with (
            running(throttled.start()) as grant_query,
            timers.ticking() as release_query,
        ):
            run_replays(grant_query, replay)
            last_arrival_ms = (
                throttled.grants().agg(F.max("arrival_ms")).first()[0] or 0
            )
            timers.wait(release_query, until_ms=last_arrival_ms + _LINGER_MS)
    timers.tick()
    result_df = timers.released().unionByName(timers.held(), allowMissingColumns=True)
    return result_df.select(
        *GRANT_COLUMNS, "released_ms", F.lit(timers.checked_ms).alias("until_ms")
    )


def stream_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all but the log's last day in batch, then stream that day from the backfilled state."""
    output_dir = scratch_folder(spark, "warm-start")
    admitted_df = _admitted(spark, data_dir)
    cutover_ms = admitted_df.agg(floor_to(F.max("arrival_ms"), DAY_MS)).first()[0]
    is_backfill = F.col("arrival_ms") < F.lit(cutover_ms)
    with replaying(admitted_df.where(~is_backfill), _ARRIVAL_ORDER) as replay:
        throttled = ThrottledStream(
            replay.stream(), CLIENT_LIMITER, output_dir, max_lateness=0
        )
        throttled.backfill(admitted_df.where(is_backfill))
        with running(throttled.start()) as query:
            run_replays(query, replay)
    phase = F.when(is_backfill, "batch").otherwise("stream").alias("phase")
    return throttled.grants().select(
        "request_id", "quota_type", "client_id", phase, "grant_ms", "wait_ms"
    )


def stream_client_usage_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert client usage from requests in ingestion order, across a restart."""
    with replaying(read_request_log(spark, data_dir), _INGESTION_ORDER) as replay:
        usage = ClientUsage(replay.stream(), scratch_folder(spark, "client-usage"))
        run_replay_with_restart(usage.start, replay)
    return usage.read()


def stream_request_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request topic's load per minute and quota type."""
    records_df = _read_capture(spark, data_dir).select(
        *RECORD_ID_COLUMNS, "msg_key", "msg_value", "msg_timestamp"
    )
    with replaying(records_df, _TIMESTAMP_ORDER, ROWS_PER_STATEFUL_TASK) as replay:
        return _replay_and_flush_windows(
            monitors.compute_request_rates(replay.stream(), replay.clock()), replay
        )


def stream_overload_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-second windows in which a client's demand exceeds its rate limit."""
    output_dir = scratch_folder(spark, "overload-alerts")
    requests_df = read_request_log(spark, data_dir).drop("source_cluster", "landed_ms")
    with replaying(requests_df, _ARRIVAL_ORDER, ROWS_PER_STATEFUL_TASK) as replay:
        alerts_df = monitors.detect_overloads(replay.stream(), replay.clock())
        table = UpdateModeTable(
            alerts_df, ["quota_type", "client_id", "window_start_ms"], output_dir
        )
        with _run_monitor(table, replay) as query:
            run_replays(query, replay)
    return table.read()


def stream_identify_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect reconnect storms: five or more identify requests from a client in quick succession."""
    attempts_df = read_request_log(spark, data_dir).where(
        F.col("request_key") == IDENTIFY_POLICY.request_key
    )
    with replaying(attempts_df, _ARRIVAL_ORDER, ROWS_PER_STATEFUL_TASK) as replay:
        return _replay_and_flush_windows(
            monitors.detect_reconnect_storms(replay.stream(), replay.clock()), replay
        )


def stream_reply_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that the live service did not answer within thirty seconds."""
    replies_df = read_table(spark, data_dir, "observed_replies").select(
        "reply_ms", "request_id"
    )
    requests_df = read_request_log(spark, data_dir).drop("landed_ms")
    with (
        replaying(
            requests_df, _ARRIVAL_ORDER, ROWS_PER_STATEFUL_TASK
        ) as request_replay,
        replaying(
            replies_df.dropna(), replies_df.columns, ROWS_PER_STATEFUL_TASK
        ) as reply_replay,
    ):
        clock = request_replay.clock(reply_replay)
        timeouts_df = monitors.detect_reply_timeouts(
            request_replay.stream(), reply_replay.stream(), clock
        )
        return _replay_and_flush_windows(timeouts_df, request_replay, reply_replay)


def _read_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_envelopes")


def _flush_and_get_send_status(
    service: QuotaService, sender: WallClockRelease, sink: Folder
) -> DataFrame:
    """Flush due replies and return each grant with its reply's ``sent_ms``, or null if unsent."""
    sender.tick()
    sent_df = parse_responses(
        sink.read(REPLY_SCHEMA), RECORD_ID_SCHEMA, times=["sent_ms"]
    )
    return (
        service.ledger.grants()
        .join(
            sent_df.select(*RECORD_ID_COLUMNS, "sent_ms"),
            list(RECORD_ID_COLUMNS),
            "left",
        )
        .select(
            *RECORD_ID_COLUMNS,
            *("quota_type", "client_id", "source_cluster"),
            F.col("arrival_ms").alias("handled_ms"),
            *("grant_ms", "sent_ms"),
            F.lit(sender.checked_ms).alias("until_ms"),
        )
    )


def _admitted(spark: SparkSession, data_dir: str, *more_columns: str) -> DataFrame:
    """Read the admitted requests, pruned to the required columns because streams persist them."""
    return admit_requests(read_request_log(spark, data_dir)).select(
        "request_id",
        "quota_type",
        "client_id",
        "arrival_ms",
        "burst",
        "period_ms",
        *more_columns,
    )


@contextmanager
def _run_monitor(
    table: AppendModeTable | UpdateModeTable, replay: TableReplay
) -> Iterator[StreamingQuery]:
    with session_settings(
        replay.inbox.spark, replay.settings() | monitors.LOCAL_SESSION_MERGE_CONF
    ):
        query = table.start()
    with reporting_late_rows(replay.inbox.spark), running(query):
        yield query


def _replay_and_flush_windows(
    monitor_df: DataFrame, replay: TableReplay, *other_replays: TableReplay
) -> DataFrame:
    """Run a monitor on ``replay``'s clock, flush the final windows and return its output."""
    table = AppendModeTable(
        monitor_df, scratch_folder(monitor_df.sparkSession, "monitor")
    )
    with _run_monitor(table, replay) as query:
        run_replays(query, replay, *other_replays)
        replay.finish(query, *other_replays)
    return table.read()
