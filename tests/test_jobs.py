"""Check each built-in job against its reference SQL, or a brute-force implementation if it has none."""

import time
from collections import Counter, deque

import pytest

from sluiceway.plans.catalog import JOBS
from sluiceway.plans.plain_sql import load_sql
from tests.support import brute_force, made_up
from tests.support.frames import assert_matches_sql, sort_rows, collect_sorted, run_sql

EQUIVALENT_JOBS = {"throttle_stream": "throttle_cluster_traffic"}
JOBS_WITHOUT_SQL = {
    "active_clients_approx",
    "client_traffic_segments",
    "deadline_aware_grants",
    "hourly_demand_forecast",
    "minimal_burst_search",
    "outage_backlog_drain",
    "quota_service_live",
    "quota_service_wait_and_reply",
    "refill_rule_comparison",
    "release_on_wall_clock",
    "reply_latency_quantiles_approx",
    "republish_request_log",
    "service_log_waits",
    "slow_reply_model",
}
JOBS_WITH_SQL = [name for name in JOBS if name not in JOBS_WITHOUT_SQL]


@pytest.fixture(params=["sample tables", "odd tables in slices"])
def data_dir(request):
    if request.param == "sample tables":
        return f"{request.getfixturevalue('sample_data')}/sf0.001"
    request.getfixturevalue("tiny_slices")
    return request.getfixturevalue("odd_dir")


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def queues(data_dir):
    rows = run_sql(data_dir, "SELECT * FROM quota_requests").fetchall()
    return brute_force.build_request_queues(made_up.Request(*row) for row in rows)


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []


def test_deadline_aware_grants(spark, data_dir, queues):
    expected = []
    for (quota_type, client), queue in queues.items():
        grant_windows = [
            (
                request.arrival_ms,
                None if request.expires_at_ms is None else request.expires_at_ms + 5000,
            )
            for request in queue
        ]
        grants = brute_force.simulate_load_shedding(
            grant_windows, *brute_force.LIMITS[quota_type]
        )
        for request, grant in zip(queue, grants):
            arrival = request.arrival_ms
            outcome = (
                ("shed", None, None)
                if grant is None
                else ("granted", grant, grant - arrival)
            )
            expected.append((request.request_id, quota_type, client, arrival, *outcome))
    assert {row[4] for row in expected} == {"granted", "shed"}
    assert collect_sorted(JOBS["deadline_aware_grants"](spark, data_dir)) == sort_rows(
        expected
    )


def test_minimal_burst_search(spark, data_dir, queues):
    expected = [
        (
            quota_type,
            client,
            len(queue),
            *brute_force.find_minimal_burst(
                [request.arrival_ms for request in queue],
                brute_force.LIMITS[quota_type][1],
                5000,
            ),
        )
        for (quota_type, client), queue in queues.items()
    ]
    assert collect_sorted(JOBS["minimal_burst_search"](spark, data_dir)) == sort_rows(
        expected
    )


def test_refill_rule_comparison(spark, data_dir, queues):
    expected = []
    for (quota_type, client), queue in queues.items():
        if quota_type != "global":
            continue
        arrivals = [request.arrival_ms for request in queue]
        for rule in (
            brute_force.sliding_log,
            brute_force.fixed_window,
            brute_force.token_bucket,
        ):
            grants = rule(arrivals, 50, 1000)
            waits = brute_force.compute_waits(arrivals, grants)
            violation_count = sum(
                later - earlier < 1000 for earlier, later in zip(grants, grants[50:])
            )
            delayed_count = sum(wait > 0 for wait in waits)
            expected.append(
                (
                    client,
                    rule.__name__,
                    delayed_count,
                    sum(waits),
                    max(waits),
                    violation_count,
                )
            )
    assert collect_sorted(JOBS["refill_rule_comparison"](spark, data_dir)) == sort_rows(
        expected
    )


def test_service_log_waits(spark, data_dir):
    lines = sorted(run_sql(data_dir, load_sql("parse_service_log")).fetchall())
    expected = []
    for (run, quota_type, client, _), group in brute_force.group_by_key(
        lines, lambda line: (line[0], *line[4:])
    ).items():
        pending = deque()
        for _, line_no, event, logged_ms, *_ in group:
            if event == "incoming":
                pending.append((line_no, logged_ms))
            elif event == "granted" and pending:
                incoming_line_no, incoming_ms = pending.popleft()
                wait_ms = (
                    None
                    if None in (logged_ms, incoming_ms)
                    else logged_ms - incoming_ms
                )
                expected.append(
                    (run, incoming_line_no, quota_type, client, line_no, wait_ms)
                )
        expected += [
            (run, line_no, quota_type, client, None, None) for line_no, _ in pending
        ]
    assert collect_sorted(JOBS["service_log_waits"](spark, data_dir)) == sort_rows(
        expected
    )


def assert_waits_in_real_time(result_df, arrival_col, released_col):
    """Assert that grant times are correct, all due rows are released, none early, and some are delayed."""
    rows = collect_sorted(
        result_df,
        "quota_type",
        "client_id",
        "grant_ms",
        arrival_col,
        released_col,
        "until_ms",
    )
    for (quota_type, _), group in brute_force.group_by_key(
        rows, lambda row: row[:2]
    ).items():
        expected = brute_force.sliding_log(
            [row[3] for row in group], *brute_force.LIMITS[quota_type]
        )
        assert [row[2] for row in group] == expected
    timestamps = [row[2:] for row in rows]
    for grant, _, release, cutoff in timestamps:
        assert (
            grant > cutoff
            if release is None
            else grant <= release <= cutoff <= time.time() * 1000
        )
    assert any(release is None for _, _, release, _ in timestamps)
    assert any(release and grant > arrival for grant, arrival, release, _ in timestamps)


@pytest.mark.parametrize("name", ["quota_service_live", "quota_service_wait_and_reply"])
def test_live_service_replies_only_to_unexpired_requests_when_due(spark, odd_dir, name):
    unexpired_query = f"""
        SELECT msg_partition, msg_offset FROM ({load_sql("ingest_request_log")})
        WHERE stored_in = 'requests' AND request_key IN ('global', 'identify')
            AND (expires_at_ms IS NULL OR expires_at_ms > epoch_ms(now()))
    """
    replies_df = JOBS[name](spark, odd_dir)
    assert assert_matches_sql(
        replies_df.select("msg_partition", "msg_offset"), odd_dir, unexpired_query
    )
    assert_waits_in_real_time(replies_df, "handled_ms", "sent_ms")


def test_release_on_wall_clock(spark, odd_dir):
    result_df = JOBS["release_on_wall_clock"](spark, odd_dir)
    expected_grants = brute_force.grants(made_up.make_edge_case_requests())
    assert collect_sorted(result_df, "request_id") == [
        row[:1] for row in expected_grants
    ]
    assert_waits_in_real_time(result_df, "arrival_ms", "released_ms")
    assert result_df.where("until_ms < arrival_ms + 10000").collect() == []


def test_outage_backlog_drain(spark, data_dir):
    query = f"""
        SELECT DISTINCT epoch_us(msg_timestamp), msg_partition, msg_offset, client_id, request_key,
            expires_at_ms, is_malformed, count(*) OVER ()
        FROM ({load_sql("ingest_request_log")})
        JOIN request_envelopes USING (msg_partition, msg_offset) ORDER BY ALL
    """
    records = run_sql(data_dir, query).fetchall()
    now_ms = records[-1][0] // 1000
    batch_size = -(-records[0][-1] // 4)
    expected, grant_counts = [], Counter()
    for index, (_, *record_id, client, key, deadline, is_malformed, _) in enumerate(
        records
    ):
        outcomes = {
            "malformed": is_malformed,
            "no_client": client is None,
            "unrouted": key not in brute_force.LIMITS,
            "expired": deadline is not None and deadline < now_ms - 5000,
        }
        outcome = next(filter(outcomes.get, outcomes), "granted")
        grant = None
        if outcome == "granted":
            burst, period = brute_force.LIMITS[key]
            grant = now_ms + grant_counts[key, client] // burst * period
            grant_counts[key, client] += 1
        expected.append((*record_id, client, outcome, grant, index // batch_size))
    assert collect_sorted(JOBS["outage_backlog_drain"](spark, data_dir)) == sort_rows(
        expected
    )


def test_republish_request_log(spark, data_dir):
    log = run_sql(
        data_dir, "SELECT * EXCLUDE (landed_ms) FROM quota_requests"
    ).fetchall()
    shift_ms = 1_893_456_000_000 - min(row[4] for row in log)
    expected = []
    for *identifiers, arrival, deadline in log:
        shifted_deadline = (
            None if deadline is None else min(deadline + shift_ms, made_up.LARGEST)
        )
        payload = (
            None
            if shifted_deadline is None
            else f'{{"requestExpiresAt":{shifted_deadline}}}'
        )
        expected.append((*identifiers, arrival + shift_ms, payload))
    records_df = JOBS["republish_request_log"](spark, data_dir)
    assert collect_sorted(records_df.drop("msg_partition", "msg_offset")) == sort_rows(
        expected
    )

    sort_columns = ("msg_partition", "arrival_ms", "request_id")
    rows = collect_sorted(records_df, *sort_columns, "msg_offset", "client_id")
    client_counts = Counter(row[-1] for row in rows)
    assert len({(row[0], row[-1]) for row in rows}) == len(client_counts)
    for partition, group in brute_force.group_by_key(rows, lambda row: row[0]).items():
        assert 0 <= partition < 16 and len(group) <= len(log) / 16 + max(
            client_counts.values()
        )
        assert [row[3] for row in group] == list(range(len(group)))
