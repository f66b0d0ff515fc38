"""Tests for streaming jobs across micro-batches, restarts and mid-batch crashes."""

import os
import time

import pytest

from sluiceway.rules import Policy, Rules
from sluiceway.service.admission import admit_requests
from sluiceway.service.grants import CLIENT_LIMITER
from sluiceway.service.outcomes import RECORD_ID_SCHEMA
from sluiceway.service.replies import parse_responses
from sluiceway.session import session_settings
from sluiceway.sources.folders import VersionedTable
from sluiceway.sources.schemas import (
    OBSERVED_REPLIES_SCHEMA,
    QUOTA_REQUESTS_SCHEMA,
    REQUEST_ENVELOPES_SCHEMA,
)
from sluiceway.streaming import monitors
from sluiceway.streaming.batches import AppendModeTable, UpdateModeTable, running
from sluiceway.streaming.clock import EventClock, reporting_late_rows
from sluiceway.streaming.replay import TableReplay
from sluiceway.streaming.service import QuotaService
from sluiceway.streaming.throttle import ReleasedStream, ThrottledStream
from sluiceway.streaming.usage import ClientUsage
from tests.support.faults import crash_before_publishing
from tests.support.frames import make_df, collect_sorted, get_parquet_mtimes
from tests.support.made_up import Request, envelope, to_utc_datetime, make_requests
from tests.support.streams import Inbox, count_rows_read, run_until_idle

START_MS = 1_704_067_200_000
IN_ORDER_CLOCK = EventClock(lateness_ms=1)


def collect_grant_times(grants_df):
    return [
        grant_ms for _, grant_ms in collect_sorted(grants_df, "request_id", "grant_ms")
    ]


def test_limiter_state_persists_across_restart_after_every_row(inbox, folder):
    for request in make_requests([0, 1000, 2000, 20_000, 25_000]):
        inbox.add([request])
        job = run_until_idle(
            ThrottledStream(admit_requests(inbox.stream()), CLIENT_LIMITER, folder)
        )
    assert collect_grant_times(job.grants()) == [0, 5000, 10_000, 20_000, 25_000]


def test_late_rows_queue_behind_already_granted_rows(inbox, folder):
    rules = Rules((Policy("identify", "identify", burst=2, period_ms=1000),))
    job = ThrottledStream(admit_requests(inbox.stream(), rules), CLIENT_LIMITER, folder)
    for request in make_requests([5000, 1000, 1001]):
        inbox.add([request])
        run_until_idle(job)
    assert collect_grant_times(job.grants()) == [5000, 5000, 6000]


def test_idle_limiter_state_is_evicted_when_lateness_is_bounded(inbox, folder):
    job = ThrottledStream(
        admit_requests(inbox.stream()), CLIENT_LIMITER, folder, max_lateness=1000
    )
    inbox.add(
        [Request(0, client_id="idle"), Request(1, client_id="recent", arrival_ms=1)]
    )
    run_until_idle(job)
    inbox.add([Request(2, client_id="new", arrival_ms=6000)])
    assert collect_sorted(run_until_idle(job).ledger.state.current(), "client_id") == [
        ("new",),
        ("recent",),
    ]
    inbox.add(
        [
            Request(n, client_id=c, arrival_ms=5000)
            for n, c in [(3, "idle"), (4, "recent")]
        ]
    )
    assert collect_grant_times(run_until_idle(job).grants()) == [0, 1, 6000, 5000, 5001]


def test_stream_resumes_from_backfilled_backlog(spark, inbox, folder):
    history = admit_requests(
        make_df(spark, make_requests([0, 0, 0]), QUOTA_REQUESTS_SCHEMA)
    )
    job = ThrottledStream(admit_requests(inbox.stream()), CLIENT_LIMITER, folder)
    with crash_before_publishing("state/version=-1"):
        job.backfill(history)
    with pytest.raises(ValueError, match="interrupted"):
        job.start()
    job.backfill(history)
    inbox.add([Request(3, arrival_ms=1)])
    assert collect_grant_times(run_until_idle(job).grants()) == [
        0,
        5000,
        10_000,
        15_000,
    ]
    job.backfill(history)
    assert collect_grant_times(run_until_idle(job).grants()) == [
        0,
        5000,
        10_000,
        15_000,
    ]


def test_backfill_is_rejected_after_stream_has_started(spark, inbox, folder):
    inbox.add([Request(1, arrival_ms=1)])
    job = run_until_idle(
        ThrottledStream(admit_requests(inbox.stream()), CLIENT_LIMITER, folder)
    )
    with pytest.raises(ValueError, match="before the stream"):
        job.backfill(
            admit_requests(make_df(spark, [Request(0)], QUOTA_REQUESTS_SCHEMA))
        )


def test_held_rows_are_released_when_other_clients_advance_event_time(inbox, folder):
    inbox.add(make_requests([0, 0, 0]))
    for n, (event_time_ms, expected_grants) in enumerate(
        [(0, []), (5000, [0]), (5001, [0, 5000])]
    ):
        inbox.add([Request(100 + n, "global", "other", arrival_ms=event_time_ms)])
        job = run_until_idle(
            ReleasedStream(admit_requests(inbox.stream()), CLIENT_LIMITER, folder)
        )
        assert (
            collect_grant_times(job.released().where("client_id = 'a'"))
            == expected_grants
        )

    inbox.add([Request(200, "global", "other", arrival_ms=10_001)])
    with crash_before_publishing("held/version=3"):
        run_until_idle(job)
    assert collect_grant_times(
        run_until_idle(job).released().where("client_id = 'a'")
    ) == [0, 5000, 10_000]
    assert collect_sorted(job.held(), "request_id") == [(200,)]


@pytest.mark.parametrize(
    "piece", ["grants/batch=1", "replies/batch=1", "state/version=1"]
)
def test_service_processes_each_record_exactly_once_despite_crash(inbox, folder, piece):
    def make_service():
        return QuotaService(inbox.path, folder / "service")

    inbox.add_records(make_requests([0, 1]))
    run_until_idle(make_service())
    duplicate = Request(1, arrival_ms=1)
    expired = Request(3, expires_at_ms=-6000)
    inbox.add_records(
        [duplicate, Request(2, arrival_ms=2), expired, Request(4, "unknown")]
    )
    with crash_before_publishing(piece):
        run_until_idle(make_service())
    run_until_idle(make_service())

    replies = parse_responses(make_service().read("replies"), RECORD_ID_SCHEMA)
    assert collect_sorted(replies, "msg_offset", "grant_ms") == [
        (0, 0),
        (1, 5000),
        (2, 10_000),
    ]
    assert collect_sorted(make_service().read("decisions"), "msg_offset", "event") == [
        *((offset, event) for offset in range(3) for event in ("granted", "incoming")),
        (3, "expired"),
    ]
    assert collect_sorted(make_service().read("rejected"), "msg_offset", "reason") == [
        (4, "unrouted")
    ]

    mtimes = get_parquet_mtimes(folder.path)
    run_until_idle(make_service())
    assert get_parquet_mtimes(folder.path) == mtimes


def test_service_processes_file_weeks_older_than_latest(inbox, folder, tmp_path):
    inbox.add_records([Request(0)])
    service = run_until_idle(QuotaService(inbox.path, folder / "service"))
    inbox.add_records([Request(1)])
    os.utime(tmp_path / "inbox" / "1.parquet", (0, time.time() - 40 * 86_400))
    assert run_until_idle(service).read("replies").count() == 2


def test_backlog_is_drained_in_order_in_bounded_batches(inbox, folder):
    def make_service(max_records):
        return QuotaService(
            inbox.path, folder / "out", judged_at_ms=9000, max_batch_records=max_records
        )

    requests = [
        *make_requests([0] * 3),
        Request(3, expires_at_ms=3999),
        Request(4, "unknown"),
    ]
    timestamps = [to_utc_datetime(0, micros=1), *[to_utc_datetime(0)] * 4]
    records = [
        envelope(request, msg_timestamp=ts) for request, ts in zip(requests, timestamps)
    ]
    inbox.add(records + records, "request_envelopes")
    with crash_before_publishing("grants/batch=1"):
        run_until_idle(make_service(2))
    inbox.add(
        [records[0], envelope(Request(5, expires_at_ms=4000))], "request_envelopes"
    )
    assert collect_sorted(
        run_until_idle(make_service(3)).outcomes(),
        "batch",
        "msg_offset",
        "outcome",
        "grant_ms",
    ) == [
        *[(0, 1, "granted", 9000), (0, 2, "granted", 14_000)],
        *[(1, 3, "expired", None), (1, 4, "unrouted", None)],
        *[(2, 0, "granted", 19_000), (3, 5, "granted", 24_000)],
    ]


def test_rows_read_on_restart_with_late_duplicate_do_not_grow_with_batch_count(
    spark, inbox, folder, monkeypatch
):
    monkeypatch.setattr(VersionedTable, "MAX_LAYERS", 1)

    def make_service():
        return QuotaService(inbox.path, folder / "service")

    def make_batch(batch_id):
        return make_requests([batch_id * 600_000] * 100, first_id=100 * batch_id)

    def count_restart_reads_after(batch_ids):
        with running(make_service().start()) as query:
            for batch_id in batch_ids:
                inbox.add_records(make_batch(batch_id))
                query.processAllAvailable()
        inbox.add_records(make_batch(0)[:1] + make_batch(batch_ids.stop))
        return count_rows_read(spark, lambda: run_until_idle(make_service()))

    assert (
        count_restart_reads_after(range(2))
        >= count_restart_reads_after(range(3, 8))
        > 0
    )
    assert make_service().read("replies").count() == 900


def test_batch_writes_state_only_for_changed_limiters(inbox, folder):
    job = ThrottledStream(admit_requests(inbox.stream()), CLIENT_LIMITER, folder)
    for batch_id, clients in enumerate(["abc", "b", "ab"]):
        inbox.add(
            Request(3 * batch_id + n, client_id=client)
            for n, client in enumerate(clients)
        )
        state_df = (
            run_until_idle(job).ledger.state.folder(batch_id).read("client_id STRING")
        )
        assert collect_sorted(state_df) == [(client,) for client in clients]
    assert collect_grant_times(job.grants()) == [0, 0, 0, 5000, 5000, 10_000]


def test_output_path_cannot_overlap_source_path(inbox, folder):
    with pytest.raises(ValueError, match="own place"):
        QuotaService(inbox.path, folder / "service").sender(f"{inbox.path}/")
    with pytest.raises(ValueError, match="own place"):
        QuotaService(inbox.path, folder / "inbox" / "service")


def test_restart_fails_when_checkpoint_is_missing(inbox, folder):
    usage = run_until_idle(ClientUsage(inbox.stream(), folder))
    (folder / "checkpoint").move_to(folder / "elsewhere")
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        usage.start()


def test_retried_batch_is_not_double_counted(inbox, folder, monkeypatch):
    usage = ClientUsage(inbox.stream(), folder)
    inbox.add(
        [Request(1, arrival_ms=9000, source_cluster=None), Request(0, arrival_ms=9000)]
    )
    run_until_idle(usage)
    inbox.add([Request(2, arrival_ms=8000, expires_at_ms=0)])
    upsert = usage._upsert

    def upsert_then_crash(batch_df, batch_id):
        upsert(batch_df, batch_id)
        raise OSError("staged crash")

    monkeypatch.setattr(usage, "_upsert", upsert_then_crash)
    with pytest.raises(Exception, match="staged crash"):
        run_until_idle(usage)
    resumed = run_until_idle(ClientUsage(inbox.stream(), folder))
    assert collect_sorted(resumed.read()) == [("identify", "a", 3, 1, 8000, 9000, None)]


def test_request_rates_deduplicate_across_batches(inbox, folder):
    rates = monitors.compute_request_rates(
        inbox.stream(REQUEST_ENVELOPES_SCHEMA), IN_ORDER_CLOCK
    )
    table = AppendModeTable(rates, folder)
    for batch in (
        make_requests([START_MS]),
        make_requests([START_MS, START_MS, START_MS + 60_001]),
    ):
        inbox.add_records(batch)
        run_until_idle(table)
    assert collect_sorted(table.read(), "minute_ms", "records") == [(START_MS, 2)]
    inbox.add_records(make_requests([START_MS + 120_001], first_id=3))
    assert collect_sorted(run_until_idle(table).read(), "minute_ms", "records") == [
        (START_MS, 2),
        (START_MS + 60_000, 1),
    ]


def test_overload_is_emitted_immediately_and_its_count_is_updated(inbox, folder):
    alerts = monitors.detect_overloads(inbox.stream(), IN_ORDER_CLOCK)
    table = UpdateModeTable(
        alerts, ["quota_type", "client_id", "window_start_ms"], folder
    )
    inbox.add(make_requests([START_MS] * 3))
    assert collect_sorted(run_until_idle(table).read(), "requests") == [(3,), (3,)]
    inbox.add(make_requests([START_MS + 5000]))
    # Batch 1 was a no-data micro-batch that only advanced the watermark.
    with crash_before_publishing("updates/batch=2"):
        run_until_idle(table)
    assert collect_sorted(
        run_until_idle(table).read(), "window_start_ms", "requests"
    ) == [
        (START_MS - 5000, 3),
        (START_MS, 4),
    ]


def test_late_rows_dropped_by_monitor_are_reported(spark, inbox, folder, caplog):
    table = AppendModeTable(
        monitors.compute_request_rates(
            inbox.stream(REQUEST_ENVELOPES_SCHEMA), IN_ORDER_CLOCK
        ),
        folder,
    )
    with reporting_late_rows(spark) as dropped_counts, running(table.start()) as query:
        for batch in ([START_MS + 600_000], [START_MS] * 3):
            inbox.add_records(make_requests(batch))
            query.processAllAvailable()
    assert dropped_counts == {query.id: 3}
    assert "dropped at least 3 rows" in caplog.text


def test_reconnect_storm_spanning_batches_is_emitted_after_it_ends(inbox, folder):
    storms = AppendModeTable(
        monitors.detect_reconnect_storms(inbox.stream(), IN_ORDER_CLOCK), folder
    )
    for offsets in ([0, 0, 10_000], [20_000], [30_000]):
        inbox.add(make_requests(START_MS + offset for offset in offsets))
        assert run_until_idle(storms).read().collect() == []
    inbox.add(make_requests([START_MS + 40_001, START_MS + 40_002]))
    assert collect_sorted(run_until_idle(storms).read()) == [
        ("a", START_MS, START_MS + 30_000, 5, 1)
    ]


def test_reply_timeout_waits_for_watermark_of_slower_stream(inbox, folder, tmp_path):
    reply_inbox = Inbox(folder / "replies", tmp_path / "replies")
    timeouts = monitors.detect_reply_timeouts(
        inbox.stream(), reply_inbox.stream(OBSERVED_REPLIES_SCHEMA), IN_ORDER_CLOCK
    )
    table = AppendModeTable(timeouts, folder)
    delays_by_id = {
        0: [0],
        1: [-1, 30_001],
        2: [-1, 30_000, 50_000],
        3: [],
        4: [600_000],
    }
    replies = [
        (n, None, None, None, START_MS + delay)
        for n, delays in delays_by_id.items()
        for delay in delays
    ]
    with running(table.start()) as query:
        inbox.add(make_requests([START_MS] * 4 + [START_MS + 600_000] * 2))
        query.processAllAvailable()
        assert table.read().collect() == []
        reply_inbox.add(replies, "observed_replies")
        query.processAllAvailable()
        assert collect_sorted(table.read(), "request_id") == [(1,), (3,)]

    # Spark checkpoints only the global watermark, so both streams must advance it again after a restart.
    inbox.add(make_requests([START_MS + 700_000], first_id=6))
    reply_inbox.add([(6, None, None, None, START_MS + 700_000)], "observed_replies")
    assert collect_sorted(run_until_idle(table).read(), "request_id") == [
        (1,),
        (3,),
        (5,),
    ]


def test_replay_delivers_each_row_exactly_once_in_ordered_batches(spark, folder):
    times = [0] * 800 + list(range(-100, 100))
    df = make_df(spark, enumerate(times), "id INT, time BIGINT")
    batches = [
        collect_sorted(batch_df, "time", "id")
        for batch_df in TableReplay(df, "time", folder).batches()
    ]
    assert len(batches) == 3
    assert sum(batches, []) == collect_sorted(df, "time", "id")


def test_replay_splits_tied_timestamps_across_batches(spark, folder):
    df = make_df(spark, [(n, 7) for n in range(9)], "id INT, time BIGINT")
    batches = [
        collect_sorted(batch_df, "id")
        for batch_df in TableReplay(df, ["time", "id"], folder).batches()
    ]
    assert batches == [
        [(n,) for n in range(first_id, first_id + 3)] for first_id in (0, 3, 6)
    ]


def test_replay_batch_count_scales_with_input_size(spark, folder):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        replay = TableReplay(spark.range(640), "id", folder, rows_per_task=2)
    assert len(list(replay.batches())) == 321


@pytest.mark.parametrize(
    "step", [1, 4000], ids=["all rows", "few rows of a large source"]
)
def test_expensive_input_is_replayed_in_balanced_ranges(spark, folder, step):
    df = spark.range(120_000).selectExpr("id", "0L AS time").where(f"id % {step} = 0")
    replay = TableReplay(df, ["time", "id"], folder, is_costly=True)
    batches = [collect_sorted(batch_df, "id") for batch_df in replay.batches()]
    assert [n for batch in batches for (n,) in batch] == list(range(0, 120_000, step))
    assert list(map(len, batches)) == pytest.approx([40_000 / step] * 3, rel=0.1)
