"""Tests for buffering rows until the wall clock reaches their grant times."""

import pytest

from sluiceway.loads.ledger import GrantLedger
from sluiceway.operators.throttle import Limiter
from sluiceway.service.outcomes import RECORD_ID_SCHEMA
from sluiceway.service.replies import REPLY_SCHEMA, parse_responses
from sluiceway.streaming import timers
from sluiceway.streaming.service import QuotaService
from sluiceway.streaming.timers import WallClockRelease, now_ms
from tests.support.faults import crash_before_publishing
from tests.support.frames import collect_sorted
from tests.support.made_up import to_utc_datetime, make_requests
from tests.support.streams import run_until_idle

LIMITER = Limiter(["key"], "time", ["id"], burst=1000, period=2000)


def make_arrivals_df(spark, ids, arrival_ms, key=0):
    columns = (
        "id",
        f"{key} AS key",
        f"{arrival_ms}L AS time",
        "timestamp_micros(1) AS payload",
    )
    return spark.range(ids.start, ids.stop).selectExpr(*columns)


@pytest.fixture
def ledger(spark, folder):
    return GrantLedger(folder, LIMITER, make_arrivals_df(spark, range(0), 0).schema)


@pytest.fixture
def set_clock(monkeypatch):
    return lambda time_ms: monkeypatch.setattr(timers, "now_ms", lambda: time_ms)


def test_releases_backlog_in_real_time_after_restart_without_new_input(
    spark, ledger, folder
):
    start_ms = now_ms() + 5000
    ledger.grant(0, make_arrivals_df(spark, range(5000), start_ms))
    initial_releaser = WallClockRelease(ledger, folder / "timers")
    initial_releaser.tick()
    assert initial_releaser.held().count() >= 1000

    deliveries = []

    def record_deliveries(batch_df, _batch_id):
        sent_ms = now_ms()
        deliveries.extend(
            (grant_ms, sent_ms) for (grant_ms,) in collect_sorted(batch_df, "grant_ms")
        )

    resumed_releaser = WallClockRelease(ledger, folder / "timers", record_deliveries)
    with resumed_releaser.ticking() as query:
        resumed_releaser.wait(query)
    assert collect_sorted(resumed_releaser.released(), "id", "grant_ms", "payload") == [
        (n, start_ms + n // 1000 * 2000, to_utc_datetime(0, micros=1))
        for n in range(5000)
    ]
    assert len(deliveries) == 5000 and all(
        grant_ms <= sent_ms for grant_ms, sent_ms in deliveries
    )


def test_multi_batch_backlog_is_compacted_and_released_on_time(
    spark, ledger, folder, set_clock, monkeypatch
):
    monkeypatch.setattr(timers, "MAX_WAITING_PARTS", 2)
    releaser = WallClockRelease(ledger, folder / "timers")
    for second in range(11):
        if second < 6:
            ids = range(3000 * second, 3000 * second + 3000)
            ledger.grant(
                second, make_arrivals_df(spark, ids, 1000 * second, key=second)
            )
        set_clock(1000 * second)
        if second == 3:
            with crash_before_publishing("release=3"):
                releaser.tick()
        releaser.tick()
    assert (folder / "timers" / "held").exists()
    assert collect_sorted(releaser.released(), "id", "released_ms") == collect_sorted(
        ledger.grants(), "id", "grant_ms"
    )


def test_service_replies_and_logs_grant_only_after_wait_elapses(
    inbox, folder, set_clock
):
    def make_service():
        return QuotaService(inbox.path, folder / "service", wall_clock=True)

    inbox.add_records(make_requests([0, 1, 2]))
    processed_ms = run_until_idle(make_service()).ledger.clock(0)
    sink = folder / "sent"
    for elapsed_ms, expected_offsets in [(4999, [(0,)]), (5000, [(0,), (1,)])]:
        set_clock(processed_ms + elapsed_ms)
        with crash_before_publishing(f"decisions/batch={-len(expected_offsets)}"):
            make_service().sender(sink.path).tick()
        make_service().sender(sink.path).tick()
        replies_df = parse_responses(sink.read(REPLY_SCHEMA), RECORD_ID_SCHEMA)
        assert collect_sorted(replies_df, "msg_offset") == expected_offsets
        assert collect_sorted(
            make_service().read("decisions"), "event", "msg_offset"
        ) == [
            *(("granted", *offset) for offset in expected_offsets),
            *(("incoming", offset) for offset in range(3)),
        ]
