"""Tests for error-prone report boundary cases, with hand-computed expected values."""

from sluiceway.functions.times import HOUR_MS, MINUTE_MS
from sluiceway.reports import backlog, demand, quality
from sluiceway.rules import DEFAULT_RULES, Policy, Rules
from sluiceway.service.admission import route_requests
from sluiceway.service.grants import grant_requests
from sluiceway.sources.schemas import QUOTA_REQUESTS_SCHEMA
from tests.support.frames import make_df, collect_sorted
from tests.support.made_up import make_requests


def make_grants_df(spark, arrivals, rules=DEFAULT_RULES):
    return grant_requests(
        make_df(spark, make_requests(arrivals), QUOTA_REQUESTS_SCHEMA), rules
    )


def test_adjacent_wait_intervals_merge_into_one_episode(spark):
    episodes = backlog.backlog_episodes(make_grants_df(spark, [0, 1, 5000, 10_001]))
    assert collect_sorted(
        episodes, "start_ms", "end_ms", "delayed", "peak_waiting"
    ) == [
        (1, 10_000, 2, 1),
        (10_001, 15_000, 1, 1),
    ]


def test_queue_depth_excludes_requests_granted_at_arrival_time(spark):
    depths = backlog.compute_queue_depth_on_arrival(
        make_grants_df(spark, [0, 0, 0, 4999, 5000])
    )
    assert collect_sorted(depths, "request_id", "ahead", "oldest_waiting_id") == [
        (0, 0, None),
        (1, 0, None),
        (2, 1, 1),
        (3, 2, 1),
        (4, 2, 2),
    ]


def test_backlog_timeline_includes_minutes_without_events(spark):
    low_rate_rules = Rules(
        (Policy("identify", "identify", burst=1, period_ms=3 * MINUTE_MS),)
    )
    assert collect_sorted(
        backlog.build_backlog_timeline(make_grants_df(spark, [0, 10], low_rate_rules))
    ) == [
        (0, 1, MINUTE_MS - 10),
        (MINUTE_MS, 1, MINUTE_MS),
        (2 * MINUTE_MS, 1, MINUTE_MS),
    ]


def test_demand_spike_must_strictly_exceed_threshold(spark):
    baseline = [hour * HOUR_MS for hour in range(0, 24, 2) for _ in range(20)]
    requests = [
        request
        for client, request_count in (("at", 50), ("above", 51))
        for request in make_requests(
            baseline + [24 * HOUR_MS] * request_count, client_id=client
        )
    ]
    spikes = demand.detect_demand_spikes(
        route_requests(make_df(spark, requests, QUOTA_REQUESTS_SCHEMA))
    )
    assert collect_sorted(spikes) == [
        ("identify", "above", 24 * HOUR_MS, 51, 10.0, 10.0)
    ]


def test_gap_of_exactly_one_minute_does_not_split_incident(spark):
    times = [59_999 + n * MINUTE_MS for n in range(5)]
    expired = make_requests([*times, times[-1] + MINUTE_MS + 1], expires_at_ms=0)
    unexpired = make_requests(
        [times[0] - 1, times[0], times[2] + 5, times[-1], times[-1] + 1]
    )
    incidents = quality.detect_expiry_incidents(
        make_df(spark, expired + unexpired, QUOTA_REQUESTS_SCHEMA)
    )
    assert collect_sorted(incidents) == [("east", times[0], times[-1], 5, 1, 8)]
