import pytest

from sluiceway.rules import GLOBAL_POLICY, Policy, Rules
from sluiceway.service.admission import (
    MAX_INLINE_POLICIES,
    drop_expired,
    route_requests,
)
from sluiceway.service.capture import replay_capture
from sluiceway.service.decisions import build_decision_log
from sluiceway.service.grants import (
    decide_requests,
    grant_across_restarts,
    grant_requests,
)
from sluiceway.sources.schemas import QUOTA_POLICIES_SCHEMA, QUOTA_REQUESTS_SCHEMA
from tests.support import brute_force
from tests.support.frames import make_df, collect_sorted, get_parquet_mtimes
from tests.support.made_up import (
    LARGEST,
    Request,
    envelope,
    make_edge_case_requests,
    make_requests,
    write_table,
)


def grant_and_collect(spark, requests):
    return collect_sorted(
        grant_requests(make_df(spark, requests, QUOTA_REQUESTS_SCHEMA)),
        "request_id",
        "grant_ms",
    )


def test_grants_match_brute_force_reference(spark, either_layout):
    assert grant_and_collect(spark, make_edge_case_requests()) == brute_force.grants(
        make_edge_case_requests()
    )


@pytest.mark.parametrize("size", [0, 2, MAX_INLINE_POLICIES + 5])
def test_routing_supports_any_policy_table_size(spark, size):
    valid_policies = [(f"key {n}", "shared label", n + 1, 1000) for n in range(size)]
    policies = make_df(
        spark,
        [*valid_policies, ("off", "off", 0, 1), ("", "off", 1, -1)],
        QUOTA_POLICIES_SCHEMA,
    )
    keys = [*(key for key, *_ in valid_policies), "off", "", None, "Key 0"]
    requests = make_df(
        spark, [Request(n, key) for n, key in enumerate(keys)], QUOTA_REQUESTS_SCHEMA
    )
    assert collect_sorted(
        route_requests(requests, policies), *policies.columns
    ) == sorted(valid_policies)


def test_request_expires_only_after_full_grace_period(spark):
    deadlines = [None, 20_000, 5001, 5000, 4999, LARGEST]
    requests = [
        Request(n, arrival_ms=10_000, expires_at_ms=ms)
        for n, ms in enumerate(deadlines)
    ]
    unexpired_df = drop_expired(make_df(spark, requests, QUOTA_REQUESTS_SCHEMA))
    assert collect_sorted(unexpired_df, "request_id") == [(0,), (1,), (2,), (3,), (5,)]


def test_request_is_still_granted_if_deadline_passes_while_queued(spark):
    requests = make_requests([0, 0, 0], expires_at_ms=1000)
    assert grant_and_collect(spark, requests) == [(0, 0), (1, 5000), (2, 10_000)]


def test_quota_is_shared_across_clusters_but_not_clients_or_types(spark):
    requests = [
        Request(0, "identify", "a", "east"),
        Request(1, "identify", "a", "west"),
        Request(2, "identify", "b", "east"),
        Request(3, "global", "a", "east"),
        Request(4, "other", "a", "east"),
    ]
    assert grant_and_collect(spark, requests) == [(0, 0), (1, 5000), (2, 0), (3, 0)]


def test_expired_request_is_logged_once_and_consumes_no_quota(spark):
    requests = [
        Request(0, arrival_ms=10_000, expires_at_ms=0),
        Request(1, arrival_ms=10_001, source_cluster=None),
    ]
    log = build_decision_log(
        decide_requests(make_df(spark, requests, QUOTA_REQUESTS_SCHEMA))
    )
    expired_message = "Incoming expired 'identify' quota request from client 'a' in cluster east, ignoring"
    assert collect_sorted(log, "event_ms", "level", "message") == [
        (10_000, "INFO", expired_message),
        (
            10_001,
            "DEBUG",
            "Granted 'identify' quota request for client 'a' in cluster null",
        ),
        (
            10_001,
            "DEBUG",
            "Incoming 'identify' quota request from client 'a' in cluster null",
        ),
    ]


def test_restart_drops_queued_requests_and_resets_quota(spark):
    requests = make_df(spark, make_requests([0, 1, 2, 10_000]), QUOTA_REQUESTS_SCHEMA)
    result = grant_across_restarts(
        requests, make_df(spark, [(10_000,)], "restarted_ms BIGINT")
    )
    assert collect_sorted(result, "request_id", "run_start_ms", "grant_ms", "lost") == [
        (0, None, 0, False),
        (1, None, 5000, False),
        (2, None, None, True),
        (3, 10_000, 10_000, False),
    ]


@pytest.mark.parametrize(
    "make",
    [
        lambda: Policy("key", "type", burst=0, period_ms=1),
        lambda: Rules(policies=()),
        lambda: Rules(policies=(GLOBAL_POLICY, Policy("other", "global", 1, 1))),
        lambda: Rules(grace_ms=-1),
    ],
)
def test_invalid_rules_are_rejected(make):
    with pytest.raises(ValueError):
        make()


def test_replay_accounts_for_every_record_and_is_idempotent(spark, tmp_path):
    # The truncated payload is synthetic test data.
    records = [
        *map(envelope, make_requests([0, 1]) * 2),
        envelope(Request(2, expires_at_ms=-5001)),
        envelope(Request(3, "ping", expires_at_ms=-5001)),
        envelope(Request(4, "ping"), headers=None),
        envelope(Request(5), headers=None, msg_value=b"{"),
    ]
    capture_dir = tmp_path / "capture"
    output_dir = tmp_path / "output"
    write_table(capture_dir / "first.parquet", "request_envelopes", records)

    def run_replay(**options):
        outcomes = replay_capture(spark, str(capture_dir), str(output_dir), **options)
        return collect_sorted(outcomes, "msg_offset", "outcome", "grant_ms")

    outcomes = run_replay()
    assert outcomes == [
        (0, "granted", 0),
        (1, "granted", 5000),
        (2, "expired", None),
        (3, "unrouted", None),
        (4, "no_client", None),
        (5, "malformed", None),
    ]
    assert spark.read.parquet(f"{output_dir}/replies").count() == 2
    assert spark.read.parquet(f"{output_dir}/decisions").count() == 5
    assert collect_sorted(
        spark.read.parquet(f"{output_dir}/rejected"), "reason", "msg_value"
    ) == [
        ("malformed", b"{"),
        ("no_client", None),
        ("unrouted", b'{"requestExpiresAt":-5001}'),
    ]

    mtimes = get_parquet_mtimes(output_dir)
    assert run_replay() == outcomes
    with pytest.raises(FileExistsError):
        run_replay(rules=Rules(grace_ms=0))
    write_table(
        capture_dir / "second.parquet", "request_envelopes", [envelope(Request(6))]
    )
    with pytest.raises(FileExistsError):
        run_replay()
    assert get_parquet_mtimes(output_dir) == mtimes
