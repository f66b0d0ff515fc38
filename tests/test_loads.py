import random
from datetime import date

import pytest

from sluiceway.functions.times import DAY_MS
from sluiceway.loads.corrections import CorrectedGrants
from sluiceway.loads.daily import DailyGrants, write_partitioned_by_day
from sluiceway.loads.ingest import RequestStore
from sluiceway.loads.limits import LimitTable
from sluiceway.operators.slices import SlicePlan
from sluiceway.rules import Policy, Rules
from sluiceway.sources.schemas import (
    LIMIT_CHANGES_SCHEMA,
    QUOTA_REQUESTS_SCHEMA,
    REQUEST_ENVELOPES_SCHEMA,
)
from sluiceway.sources.scratch import materialize
from tests.support import brute_force
from tests.support.faults import crash_before_publishing
from tests.support.frames import make_df, collect_sorted, get_parquet_mtimes
from tests.support.made_up import (
    Request,
    envelope,
    to_utc_datetime,
    make_edge_case_requests,
    make_requests,
)
from tests.support.streams import count_rows_read

ONE_PER_DAY_RULES = Rules((Policy("identify", "identify", burst=1, period_ms=DAY_MS),))


@pytest.fixture
def daily(spark, folder):
    """Return a daily loader where client "a" has a backlog on day 1, no requests on day 2 and one on day 3."""
    requests = [
        *make_requests([0, 1, 2, 2 * DAY_MS]),
        Request(4, client_id="b", arrival_ms=DAY_MS),
    ]
    write_partitioned_by_day(
        make_df(spark, requests, QUOTA_REQUESTS_SCHEMA), folder / "log"
    )
    return DailyGrants(folder / "log", folder / "out", ONE_PER_DAY_RULES)


def test_daily_load_reads_only_current_partition_and_previous_state(daily, tmp_path):
    daily.catch_up(through=date(1970, 1, 2))
    # Corrupt the earlier request and grant partitions so that any read of them fails.
    original_files = {
        path: path.read_bytes() for path in tmp_path.rglob("*=1970-01-0[12]/*.parquet")
    }
    for path in original_files:
        path.write_bytes(b"unreadable")
    daily.catch_up()
    for path, content in original_files.items():
        path.write_bytes(content)

    assert len(original_files) >= 4
    assert collect_sorted(daily.read(), "request_id", "arrival_date", "grant_ms") == [
        (0, date(1970, 1, 1), 0),
        (1, date(1970, 1, 1), DAY_MS),
        (2, date(1970, 1, 1), 2 * DAY_MS),
        (3, date(1970, 1, 3), 3 * DAY_MS),
        (4, date(1970, 1, 2), DAY_MS),
    ]


def test_daily_load_retry_after_crash_writes_no_duplicates(daily, tmp_path):
    with crash_before_publishing("state/version=19700101"):
        daily.catch_up()
    with pytest.raises(ValueError, match="unfinished"):
        daily.load(date(1970, 1, 2))
    daily.catch_up()
    mtimes = get_parquet_mtimes(tmp_path)
    daily.load(date(1970, 1, 1))
    assert get_parquet_mtimes(tmp_path) == mtimes
    assert collect_sorted(daily.read(), "request_id", "grant_ms") == list(
        enumerate([0, DAY_MS, 2 * DAY_MS, 3 * DAY_MS, DAY_MS])
    )


def test_daily_load_rejects_out_of_order_dates(daily):
    daily.load(date(1970, 1, 3))
    with pytest.raises(ValueError, match="later day"):
        daily.load(date(1970, 1, 1))


def test_out_of_order_merges_match_full_recompute(spark, folder):
    requests = make_edge_case_requests()
    random.Random(0).shuffle(requests)
    table = CorrectedGrants(folder)
    table.load(make_df(spark, requests[:500], QUOTA_REQUESTS_SCHEMA))
    table.merge(make_df(spark, requests[400:800], QUOTA_REQUESTS_SCHEMA))
    table.merge(make_df(spark, requests[700:], QUOTA_REQUESTS_SCHEMA))

    assert collect_sorted(table.read(), "request_id", "grant_ms") == brute_force.grants(
        requests
    )
    initial_df = table.read().where("merge_action != 'inserted'")
    assert collect_sorted(
        initial_df, "request_id", "first_grant_ms"
    ) == brute_force.grants(requests[:500])

    mtimes = get_parquet_mtimes(folder.path)
    table.merge(make_df(spark, requests, QUOTA_REQUESTS_SCHEMA))
    with pytest.raises(FileExistsError):
        table.load(make_df(spark, requests, QUOTA_REQUESTS_SCHEMA))
    assert get_parquet_mtimes(folder.path) == mtimes


def test_merge_scans_source_once_and_target_twice(spark, folder):
    num_rows = 5000
    requests_df = materialize(
        make_df(spark, make_requests(range(num_rows)), QUOTA_REQUESTS_SCHEMA)
    )
    table = CorrectedGrants(folder)
    table.load(requests_df.where(f"request_id % {num_rows} != 0"))
    rows_read = count_rows_read(
        spark, lambda: table.merge(requests_df.where(f"request_id % {num_rows} = 0"))
    )
    assert rows_read <= 3.01 * num_rows
    assert collect_sorted(table.read(), "request_id", "grant_ms") == [
        (n, 5000 * n) for n in range(num_rows)
    ]


def test_merge_detects_skewed_keys_once(spark, folder, tiny_slices, monkeypatch):
    initial_requests = make_requests(range(0, 600, 2))
    late_requests = [
        *make_requests([1], first_id=300),
        *make_requests(range(300), 301, client_id="new"),
    ]
    table = CorrectedGrants(folder)
    table.load(make_df(spark, initial_requests, QUOTA_REQUESTS_SCHEMA))
    original_plan, plans = SlicePlan.plan, []

    def record_plan(*args):
        plans.append(original_plan(*args))
        return plans[-1]

    monkeypatch.setattr(SlicePlan, "plan", record_plan)
    table.merge(make_df(spark, late_requests, QUOTA_REQUESTS_SCHEMA))
    assert [len(plan.heavy_keys) for plan in plans] == [2]
    assert collect_sorted(table.read(), "request_id", "grant_ms") == brute_force.grants(
        initial_requests + late_requests
    )


def test_merge_handles_null_clients_duplicate_ids_and_empty_input(
    spark, folder, either_layout
):
    initial_requests = [
        Request(1, client_id=None, arrival_ms=10),
        *[Request(2, arrival_ms=10)] * 2,
    ]
    late_requests = [
        Request(3, client_id=None),
        Request(2, client_id="other"),
        Request(4, None),
    ]
    table = CorrectedGrants(folder)
    table.load(make_df(spark, initial_requests, QUOTA_REQUESTS_SCHEMA))
    for requests in ([], late_requests):
        table.merge(make_df(spark, requests, QUOTA_REQUESTS_SCHEMA))

    assert collect_sorted(
        table.read(), "request_id", "client_id", "grant_ms", "merge_action"
    ) == [
        (1, None, 5000, "updated"),
        (2, "a", 10, "unchanged"),
        (2, "a", 5010, "unchanged"),
        (3, None, 0, "inserted"),
    ]


def test_limit_changes_are_idempotent_and_order_independent(spark, folder):
    def make_change(change_id, client, burst, changed_ms, removed=False):
        return (
            change_id,
            client,
            "global",
            burst,
            1000,
            removed,
            to_utc_datetime(changed_ms),
        )

    batches = [
        [
            make_change(1, "kept", 5, changed_ms=10),
            make_change(2, "gone", None, changed_ms=20, removed=True),
        ],
        [
            make_change(3, "gone", 9, changed_ms=15),
            make_change(4, "kept", 6, changed_ms=10),
            make_change(5, "kept", 0, changed_ms=99),
        ]
        * 2,
        [
            make_change(6, "kept", None, changed_ms=99),
            make_change(7, "new", 1, changed_ms=0),
        ],
    ]
    table = LimitTable(folder)
    for changes in [*batches, batches[1], batches[0]]:
        table.apply(make_df(spark, changes, LIMIT_CHANGES_SCHEMA))

    limits = collect_sorted(table.limits(), "client_id", "burst", "change_id")
    assert limits == [("kept", 6, 4), ("new", 1, 7)]
    assert collect_sorted(table.quarantined(), "change_id", "reason") == [
        (5, "limit_below_one"),
        (6, "missing_limit"),
    ]


def test_small_limit_batch_writes_only_delta(spark, folder):
    initial_changes = [
        (n, f"client {n}", "global", 5, 1000, False, to_utc_datetime(0))
        for n in range(100)
    ]
    tombstone = (100, "client 0", "global", None, None, True, to_utc_datetime(1))
    for changes in (initial_changes, [tombstone]):
        LimitTable(folder).apply(make_df(spark, changes, LIMIT_CHANGES_SCHEMA))

    assert (folder / "limits").part("version", 1).read(
        LIMIT_CHANGES_SCHEMA
    ).count() == 1
    assert collect_sorted(LimitTable(folder).limits(), "change_id") == [
        (n,) for n in range(1, 100)
    ]


def test_ingest_deduplicates_overlapping_batches(spark, folder):
    # The invalid UTF-8 payload is synthetic test data.
    records = [
        envelope(Request(0, "unknown", expires_at_ms=-DAY_MS)),
        envelope(Request(1, arrival_ms=DAY_MS - 1)),
        envelope(Request(2), msg_value=b"\xff"),
        envelope(Request(3), headers=[]),
        envelope(Request(0, arrival_ms=DAY_MS), msg_partition=1),
    ]
    store = RequestStore(folder)
    for batch in (records[:3] * 2, records[1:], records):
        store.load(make_df(spark, batch, REQUEST_ENVELOPES_SCHEMA))

    assert collect_sorted(store.requests(), "msg_partition", "msg_offset") == [
        (0, 0),
        (0, 1),
        (1, 0),
    ]
    assert sorted((folder / "requests").part_values("arrival_date")) == [
        "1970-01-01",
        "1970-01-02",
    ]
    assert collect_sorted(
        store.quarantined(), "msg_offset", "reason", "msg_key", "msg_value"
    ) == [
        (2, "malformed", b"identify", b"\xff"),
        (3, "no_client", b"identify", None),
    ]
