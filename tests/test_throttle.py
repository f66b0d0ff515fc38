import random
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sluiceway.operators import throttle as throttling
from sluiceway.operators.throttle import (
    Limiter,
    compute_closing_state,
    throttle,
    throttle_scenarios,
    throttle_timestamps,
)
from sluiceway.session import session_settings
from sluiceway.sources.scratch import materialize
from tests.support import brute_force
from tests.support.frames import make_df, collect_sorted

SCHEMA = "id BIGINT, key STRING, time BIGINT"
LIMITER = Limiter(["key"], "time", ["id"], burst=3, period=100)


def generate_skewed_traffic(size=600, seed=0):
    """Generate rows with out-of-order timestamps, skewed toward the null key."""
    rng = random.Random(seed)
    keys = [None] * 8 + ["", "a", "A"]
    return [
        (n, rng.choice(keys), rng.randrange(-40, 40) ** 3 // 9) for n in range(size)
    ]


def compute_expected_grants(rows, burst, period, sort_key=lambda row: (row[2], row[0])):
    grants = []
    for queue in brute_force.group_by_key(
        sorted(rows, key=sort_key), lambda row: row[1]
    ).values():
        grant_times = brute_force.sliding_log([row[2] for row in queue], burst, period)
        grants += zip((row[0] for row in queue), grant_times)
    return sorted(grants)


@pytest.mark.parametrize(
    ("burst", "period", "arrivals", "grants"),
    [
        (50, 1000, [0] * 120, [0] * 50 + [1000] * 50 + [2000] * 20),
        (1, 5000, [0, 1000, 2000, 20_000, 25_000], [0, 5000, 10_000, 20_000, 25_000]),
        (2, 1000, [0, 900, 1000, 1000, 1000], [0, 900, 1000, 1900, 2000]),
    ],
    ids=["one burst per period", "recovers when idle", "the period slides"],
)
def test_grants_match_known_schedules(
    spark, either_layout, burst, period, arrivals, grants
):
    df = make_df(spark, [(n, "a", time) for n, time in enumerate(arrivals)], SCHEMA)
    result = throttle(df, replace(LIMITER, burst=burst, period=period))
    waits = brute_force.compute_waits(arrivals, grants)
    assert collect_sorted(result, "position", "grant_ms", "wait_ms") == list(
        zip(range(len(grants)), grants, waits)
    )


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    arrivals=st.lists(
        st.tuples(st.sampled_from([None, "a"]), st.integers(-3000, 3000)),
        min_size=40,
        max_size=300,
    ),
    burst=st.integers(1, 40),
    period=st.integers(1, 2000),
)
def test_slicing_does_not_change_grant_times(
    spark, tiny_slices, arrivals, burst, period
):
    rows = [(n, *arrival) for n, arrival in enumerate(arrivals)]
    result = throttle(
        make_df(spark, rows, SCHEMA), replace(LIMITER, burst=burst, period=period)
    )
    assert collect_sorted(result, "id", "grant_ms") == compute_expected_grants(
        rows, burst, period
    )


def test_falls_back_to_shuffle_join_above_broadcast_limit(
    spark, tiny_slices, monkeypatch
):
    monkeypatch.setattr(throttling, "MAX_BROADCAST_LANES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = throttle(make_df(spark, generate_skewed_traffic(), SCHEMA), LIMITER)
        assert collect_sorted(result, "id", "grant_ms") == compute_expected_grants(
            generate_skewed_traffic(), 3, 100
        )


def test_composite_keys_with_nulls_in_different_columns_are_distinct(
    spark, either_layout
):
    rows = [(n, *((None, "a") if n % 2 else ("a", None)), 0) for n in range(80)]
    df = make_df(spark, rows, "id BIGINT, one STRING, other STRING, time BIGINT")
    limiter = Limiter(["one", "other"], "time", ["id"], burst=1, period=10)
    state = compute_closing_state(throttle(df.where("id < 41"), limiter), limiter)
    resumed_df = throttle(df.where("id >= 41"), limiter, state)
    assert collect_sorted(resumed_df, "id", "grant_ms") == [
        (n, n // 2 * 10) for n in range(41, 80)
    ]


def test_empty_key_list_applies_one_global_quota(spark, either_layout):
    result = throttle(
        make_df(spark, generate_skewed_traffic(), SCHEMA), replace(LIMITER, keys=[])
    )
    single_key_rows = [(n, "all", time) for n, _, time in generate_skewed_traffic()]
    assert collect_sorted(result, "id", "grant_ms") == compute_expected_grants(
        single_key_rows, 3, 100
    )


def test_incremental_batches_with_late_rows_match_single_pass(spark, either_layout):
    rows = generate_skewed_traffic()
    limiter = replace(LIMITER, served_by="id")
    state, results = None, []
    for batch in (rows[:2], rows[2:300], [], rows[300:]):
        grants_df = materialize(throttle(make_df(spark, batch, SCHEMA), limiter, state))
        state = materialize(compute_closing_state(grants_df, limiter, state))
        results += collect_sorted(grants_df, "id", "grant_ms", "position", "is_late")

    assert [row[:2] for row in results] == compute_expected_grants(
        rows, 3, 100, lambda row: row[0]
    )
    for (n, key, time), (*_, position, is_late) in zip(rows, results):
        prior_times = [row[2] for row in rows[:n] if row[1] == key]
        assert (position, is_late) == (
            len(prior_times),
            time < max(prior_times, default=time),
        )
    assert {len(row.recent_grants_ms) for row in state.collect()} == {3}


@pytest.mark.parametrize(("burst", "grants"), [(1, [102, 202]), (4, [3, 100])])
def test_resumes_from_state_with_different_burst(spark, burst, grants):
    first_batch_df = make_df(spark, [(n, "a", n) for n in range(3)], SCHEMA)
    state = compute_closing_state(throttle(first_batch_df, LIMITER), LIMITER)
    second_batch_df = make_df(spark, [(3, "a", 3), (4, "a", 3)], SCHEMA)
    result = throttle(second_batch_df, replace(LIMITER, burst=burst), state)
    assert collect_sorted(result, "grant_ms") == [(grant,) for grant in grants]


def test_scenarios_match_separate_runs(spark, either_layout):
    filters_by_burst = {1: F.col("time") < 0, 7: F.lit(True), 30: F.col("time") >= 0}
    result = throttle_scenarios(
        make_df(spark, generate_skewed_traffic(), SCHEMA),
        replace(LIMITER, burst="burst"),
        "burst",
        filters_by_burst,
    )
    rows_by_burst = {
        1: [row for row in generate_skewed_traffic() if row[2] < 0],
        7: generate_skewed_traffic(),
        30: [row for row in generate_skewed_traffic() if row[2] >= 0],
    }
    assert collect_sorted(result, "burst", "id", "grant_ms") == [
        (burst, *grant)
        for burst, rows in rows_by_burst.items()
        for grant in compute_expected_grants(rows, burst, 100)
    ]


@pytest.mark.parametrize(
    ("kind", "zone"), [("TIMESTAMP_NTZ", None), ("TIMESTAMP", UTC)]
)
def test_timestamps_preserve_microseconds_across_dst_transition(spark, kind, zone):
    start = datetime(2024, 3, 9, 2, 30, 0, 7, tzinfo=zone)
    day = timedelta(hours=24)
    df = make_df(
        spark, [(n, "a", start) for n in range(3)], f"id INT, key STRING, at {kind}"
    )
    result = throttle_timestamps(df, ["key"], "at", ["id"], 1, day)
    assert collect_sorted(result, "grant_ts", "wait_us") == [
        (start + n * day, n * 86_400_000_000) for n in range(3)
    ]


@pytest.mark.parametrize("limit", [{"burst": 0}, {"period": 0}, {"period": -1}])
def test_rejects_limits_below_one(limit):
    with pytest.raises(ValueError, match="at least 1"):
        replace(LIMITER, **limit)


@pytest.mark.parametrize("burst", [0, None])
def test_zero_or_null_burst_column_fails_job(spark, burst):
    df = make_df(spark, [(1, "a", 0, burst)], f"{SCHEMA}, burst INT")
    with pytest.raises(PySparkException, match="burst must be at least 1"):
        throttle(df, replace(LIMITER, burst="burst")).collect()


def test_rejects_output_column_as_limiter_input():
    with pytest.raises(ValueError, match="grant_ms"):
        replace(LIMITER, time="grant_ms")


def test_rejects_string_as_key_list():
    with pytest.raises(TypeError):
        replace(LIMITER, keys="key")
