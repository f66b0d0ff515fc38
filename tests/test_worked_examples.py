"""Test report jobs against hand-computed results for a small synthetic set of boundary cases."""

from datetime import date

import pytest

from sluiceway.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from sluiceway.plans.catalog import JOBS
from tests.support.frames import collect_sorted
from tests.support.made_up import (
    LARGEST,
    Request,
    envelope,
    to_utc_datetime,
    write_tables,
)

FIRST, SECOND = date(1970, 1, 1), date(1970, 1, 2)
EVE, NEXT_DAY = DAY_MS - 1, 25 * HOUR_MS

INPUT_TABLES = {
    "quota_requests": [
        # Requests 1-3 are granted at 0, 5000 (at the deadline) and 10000 (stale resend); 4 is expired.
        Request(1, "identify", "a", "east", 0, None, 60_000),
        Request(2, "identify", "a", "west", 0, 0, 0),
        Request(3, "identify", "a", "west", 5000, 0, 5000),
        Request(4, "identify", "a", "west", 5001, 0, 5001),
        Request(5, "identify", "b", None, 0, -5001, 0),
        Request(6, "identify", "c", "east", NEXT_DAY, None, NEXT_DAY + 60_001),
        Request(7, "", "", "north", 0, LARGEST, 0),
        # Exceed the burst limit by one request, just before midnight.
        *(Request(n, "global", "g", "north", EVE, None, EVE) for n in range(100, 151)),
    ],
    "limit_changes": [
        (1, "a", "identify", 2, 7000, False, to_utc_datetime(5)),
        (2, "a", "identify", 0, 1, False, to_utc_datetime(9)),
        (3, "a", "identify", 9, 9, False, to_utc_datetime(4)),
        (4, "g", "global", 1, 1, False, to_utc_datetime(1)),
        (5, "g", "global", None, None, True, to_utc_datetime(1)),
        (6, "", "", 5, 5, False, to_utc_datetime(1)),
    ],
    "observed_replies": [
        *[(1, "identify", "a", "east", -1)] * 2,
        *((3, "identify", "a", "west", time) for time in (4999, 9998)),
        *((request_id, None, None, None, 6000) for request_id in (4, 99, None)),
    ],
    "service_restarts": [(1, 4998, None), (2, 9999, None)],
    "service_log": [
        *[(1, 0, to_utc_datetime(5, micros=999), "INFO", "Initialization done!")] * 2,
        (1, 1, to_utc_datetime(9), "DEBUG", "Incoming 'glo"),
        (1, 2, None, None, None),
        (1, 3, None, None, "Incoming expired 'glo"),
        (2, 0, None, None, "Initialization done!"),
        (2, 1, None, None, "Error initializing Kafka"),
        (2, 2, None, None, "Granted 'glo"),
        (3, 0, None, None, " Incoming 'glo"),
    ],
    "request_envelopes": [
        *(envelope(Request(offset)) for offset in (3, 4, 4, 6, 10)),
        envelope(Request(4), msg_partition=1),
    ],
}

EXPECTED_RESULTS = {
    "client_limit_grants": [
        (1, "identify", "a", 2, 7000, 0, 0),
        (2, "identify", "a", 2, 7000, 0, 0),
        (3, "identify", "a", 2, 7000, 7000, 2000),
        (6, "identify", "c", 1, 5000, NEXT_DAY, 0),
        *((n, "global", "g", 50, 1000, EVE, 0) for n in range(100, 150)),
        (150, "global", "g", 50, 1000, EVE + 1000, 1000),
    ],
    "limiter_state_snapshot": [
        ("global", "g", 51, [EVE] * 49 + [EVE + 1000], EVE + 1000, EVE + 2000),
        ("identify", "a", 3, [10_000], 15_000, 15_000),
        ("identify", "c", 1, [NEXT_DAY], NEXT_DAY + 5000, NEXT_DAY + 5000),
    ],
    "limiter_state_growth": [
        (0, 1, 1, 1, 0),
        *((hour * HOUR_MS, 0, 1, 1, 0) for hour in range(1, 23)),
        (23 * HOUR_MS, 1, 2, 2, 0),
        (24 * HOUR_MS, 0, 2, 1, 1),
        (25 * HOUR_MS, 1, 3, 2, 1),
    ],
    "client_quota_summary": [
        ("global", "g", 51, 0, 51, 1, 0, 1000, 1000),
        ("identify", "a", 4, 1, 3, 2, 1, 10_000, 5000),
        ("identify", "b", 1, 1, 0, 0, 0, 0, None),
        ("identify", "c", 1, 0, 1, 0, 0, 0, 0),
    ],
    "daily_outcome_rollup": [
        (0, None, None, None, 57, 4, 2, 3, 11_000),
        (1, FIRST, None, None, 56, 3, 2, 3, 11_000),
        (1, SECOND, None, None, 1, 1, 0, 0, 0),
        (2, FIRST, "global", None, 51, 1, 0, 1, 1000),
        (2, FIRST, "identify", None, 5, 2, 2, 2, 10_000),
        (2, SECOND, "identify", None, 1, 1, 0, 0, 0),
        (3, FIRST, "global", "north", 51, 1, 0, 1, 1000),
        (3, FIRST, "identify", None, 1, 1, 1, 0, 0),
        (3, FIRST, "identify", "east", 1, 1, 0, 0, 0),
        (3, FIRST, "identify", "west", 3, 1, 1, 2, 10_000),
        (3, SECOND, "identify", "east", 1, 1, 0, 0, 0),
    ],
    "stale_grants": [(3, "identify", "a", "west", 10_000, 5000, 5000)],
    "wait_percentiles": [
        (FIRST, "global", 51, 0, 0, 1000, 1000, pytest.approx(1000 / 51)),
        (FIRST, "identify", 3, 5000, 5000, 5000, 5000, pytest.approx(10_000 / 3)),
        (SECOND, "identify", 1, 0, 0, 0, 0, 0),
    ],
    "top_delayed_clients": [
        (FIRST, "global", 1, "g", 1, 1000, 1),
        (FIRST, "identify", 1, "a", 2, 10_000, 1),
    ],
    "quota_utilization": [
        ("global", "g", DAY_MS - MINUTE_MS, 50, pytest.approx(50 / 3000), 1),
        ("global", "g", DAY_MS, 1, pytest.approx(1 / 3000), 0),
        ("identify", "a", 0, 3, 0.25, 3),
        ("identify", "c", NEXT_DAY, 1, pytest.approx(1 / 12), 1),
    ],
    "cross_cluster_blocking": [
        ("global", "north", "north", 1, 1, 1000),
        ("identify", "west", "east", 1, 1, 5000),
        ("identify", "west", "west", 1, 1, 5000),
    ],
    "local_limiter_overshoot": [
        ("global", "g", 1, 51, 0, 50),
        ("identify", "a", 2, 3, 1, 2),
        ("identify", "c", 1, 1, 0, 1),
    ],
    "shared_quota_cluster_groups": [
        ("east", "east", 2, 2, 5),
        ("north", "north", 1, 1, 51),
        ("west", "east", 2, 2, 5),
    ],
    "peak_demand": [
        ("global", "g", 51, 51, EVE, True),
        ("identify", "a", 3, 2, 0, True),
        ("identify", "c", 1, 1, NEXT_DAY, False),
    ],
    "burst_sweep": [
        ("global", 25, 51, 26, 1, 0, 27_000, 2000),
        ("global", 50, 51, 1, 1, 0, 1000, 1000),
        *(("global", burst, 51, 0, 0, 0, 0, 0) for burst in (100, 200)),
        ("identify", 1, 4, 2, 1, 1, 10_000, 5000),
        *(("identify", burst, 4, 0, 0, 0, 0, 0) for burst in (2, 4, 16)),
    ],
    "grace_sweep": [
        *(
            ("global", grace, 0, 0, 51, 1, 1000)
            for grace in (0, 1000, 5000, 10_000, 60_000)
        ),
        *(("identify", grace, 3, 2, 3, 1, 5000) for grace in (0, 1000)),
        ("identify", 5000, 2, 2, 4, 2, 10_000),
        *(("identify", grace, 0, 0, 6, 3, 19_999) for grace in (10_000, 60_000)),
    ],
    "resend_cost": [("identify", "a", 3, 1, 10_000, 5000)],
    "reply_reconciliation": [
        (1, "answered", 1, -1, -1),
        (2, "missing", 0, None, None),
        (3, "doubled", 2, 4999, -1),
        (4, "unexpected", 1, 6000, 999),
        (5, "ignored", 0, None, None),
        (6, "missing", 0, None, None),
        (7, "ignored", 0, None, None),
        (99, "orphan", 1, 6000, None),
        *((n, "missing", 0, None, None) for n in range(100, 151)),
    ],
    "reply_limit_audit": [("identify", "a", 9998, 2, 1, False)],
    "reply_lag_by_hour": [
        ("global", 23 * HOUR_MS, 50, 0, 0, None, None),
        ("global", DAY_MS, 1, 0, 0, None, None),
        ("identify", 0, 3, 2, 2, -5001, -1),
        ("identify", NEXT_DAY, 1, 0, 0, None, None),
    ],
    "service_run_summary": [
        (1, "started", 4, 5, 9, 1, 1, 0, 1),
        (2, "failed", 3, None, None, 0, 0, 1, 0),
        (3, "unknown", 1, None, None, 0, 0, 0, 0),
    ],
    "envelope_offset_audit": [(0, 3, 10, 4, 1, 2, 4, 3), (1, 4, 4, 1, 0, 0, 0, 0)],
    "request_log_quality": [
        (None, 1, 0, 0, 0, 0, 0, 0, 0),
        ("east", 2, 0, 0, 2, 0, 1, 0, 60_001),
        ("north", 52, 1, 1, 51, 1, 0, 50, 0),
        ("west", 3, 0, 0, 0, 0, 0, 0, 0),
    ],
    "heavy_clients_approx": [
        ("global", FIRST, "g", 51, 51),
        ("identify", FIRST, "a", 5, 4),
        ("identify", FIRST, "b", 5, 1),
        ("identify", SECOND, "c", 1, 1),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_output_matches_expected_results(spark, data_dir, name):
    assert collect_sorted(JOBS[name](spark, data_dir)) == EXPECTED_RESULTS[name]
