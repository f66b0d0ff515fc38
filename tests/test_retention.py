from datetime import date

import pytest

from sluiceway.cli import main
from sluiceway.functions.times import DAY_MS
from sluiceway.loads.retention import DecisionLog
from sluiceway.plans import granting, loading
from sluiceway.service.decisions import build_decision_log
from sluiceway.service.grants import decide_requests
from sluiceway.sources.schemas import QUOTA_REQUESTS_SCHEMA
from tests.support.faults import crash_before_publishing
from tests.support.frames import make_df, collect_sorted, get_parquet_mtimes
from tests.support.made_up import Request, make_requests, write_tables
from tests.support.streams import count_rows_read


def make_decision_log(spark, arrivals, first_id):
    requests = make_df(spark, make_requests(arrivals, first_id), QUOTA_REQUESTS_SCHEMA)
    return build_decision_log(decide_requests(requests))


def collect_granted_events(log):
    granted_df = log.read().where("event = 'granted'")
    return collect_sorted(
        granted_df, "event_date", "request_id", "events", "first_ms", "last_ms"
    )


@pytest.fixture
def log(spark, folder):
    """Build a log of two loads over three days. The last grant is on day four, which has no arrivals."""
    log = DecisionLog(folder)
    log.append(0, make_decision_log(spark, [10, DAY_MS], first_id=0))
    for _ in range(2):
        log.append(
            1,
            make_decision_log(
                spark, [20, DAY_MS + 1, *[3 * DAY_MS - 1] * 2], first_id=2
            ),
        )
    return log


def test_rollup_of_old_days_is_crash_safe_and_idempotent(spark, log, folder):
    original_events = collect_granted_events(log)
    with crash_before_publishing("contents/version=2"):
        log.maintain(days_kept=2)
    assert collect_granted_events(DecisionLog(folder)) == original_events

    log.maintain(days_kept=2)
    assert log.clear_replaced() == []
    assert collect_granted_events(log) == [
        (date(1970, 1, 1), None, 2, 10, 20),
        *original_events[2:],
    ]
    mtimes = get_parquet_mtimes(folder.path)
    assert len(mtimes) == 4
    log.maintain(days_kept=2)
    assert get_parquet_mtimes(folder.path) == mtimes

    log.append(2, make_decision_log(spark, [5], first_id=9))
    log.maintain(days_kept=2)
    assert collect_granted_events(log) == [
        (date(1970, 1, 1), None, 3, 5, 20),
        *original_events[2:],
    ]


def test_superseded_files_from_earlier_run_are_logged_but_not_deleted(
    log, folder, caplog
):
    mtimes = get_parquet_mtimes(folder.path)
    assert main(["retain", "--log", folder.path, "--days", "1"]) == 0
    assert [row[1:3] for row in collect_granted_events(log)] == [
        (None, 2),
        (None, 2),
        (4, 1),
        (5, 1),
    ]
    assert mtimes.keys() < get_parquet_mtimes(folder.path).keys()
    assert caplog.text.count("No longer part of the log") == 2


def test_retention_job_avoids_extra_scans_to_count_or_sample_loads(spark, tmp_path):
    row_count = 3000
    data_dir = write_tables(
        tmp_path, {"quota_requests": make_requests(range(row_count))}
    )
    # One scan each to grant, find expired requests, split loads and append, plus a merge of two events per request.
    assert (
        count_rows_read(spark, lambda: loading.decision_log_retention(spark, data_dir))
        <= 6 * row_count
    )


def test_retention_job_stores_complete_decisions_for_edge_case_requests(
    spark, tmp_path, folder, monkeypatch
):
    requests = [
        *[Request(1)] * 2,
        *[Request(2, expires_at_ms=-DAY_MS)] * 2,
        Request(None, client_id="", source_cluster=None, arrival_ms=7),
        Request(3, client_id=None, arrival_ms=DAY_MS),
        Request(4, request_key=None),
    ]
    data_dir = write_tables(tmp_path, {"quota_requests": requests})
    monkeypatch.setattr(loading, "scratch_folder", lambda *_: folder / "log")
    loading.decision_log_retention(spark, data_dir)

    stored_df = (
        DecisionLog(folder / "log").read().withColumnRenamed("first_ms", "event_ms")
    )
    expected_df = granting.decision_log(spark, data_dir)
    assert stored_df.count() == 10
    assert collect_sorted(stored_df, *expected_df.columns) == collect_sorted(
        expected_df
    )
