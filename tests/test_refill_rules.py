import random
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluiceway.operators import kernels, sequential
from sluiceway.operators.refill import (
    throttle_fixed_window,
    throttle_token_bucket,
    throttle_with_deadlines,
)
from sluiceway.operators.sizing import find_min_bursts
from sluiceway.operators.throttle import Limiter
from sluiceway.session import session_settings
from tests.support import brute_force
from tests.support.frames import make_df, collect_sorted

SCHEMA = "id BIGINT, key STRING, time BIGINT, deadline BIGINT"
LIMITER = Limiter(["key"], "time", ["id"], burst=4, period=100)
ARRIVAL_GAPS = {
    "often idle": [0, 0, 1, 5, 20, 400],
    "just over the limit": [0, 17, 23, 51],
    "far over the limit": [0, 0, 1],
    "all at once": [0],
}


@pytest.fixture(autouse=True)
def short_arrow_batches(spark):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield


def generate_arrivals(gaps, size=400):
    return list(accumulate(random.Random(0).choices(gaps, k=size)))


def make_single_key_df(spark, arrivals, deadlines=None):
    requests = zip(arrivals, deadlines or [None] * len(arrivals))
    return make_df(
        spark, [(n, None, *request) for n, request in enumerate(requests)], SCHEMA
    )


def collect_grant_times(grants_df):
    return [grant_ms for _, grant_ms in collect_sorted(grants_df, "id", "grant_ms")]


@pytest.mark.parametrize(
    ("apply", "grants"),
    [
        (throttle_fixed_window, [0, 900, 1000, 1000, 2000]),
        (throttle_token_bucket, [0, 900, 1000, 1400, 1900]),
    ],
)
def test_known_schedules(spark, apply, grants):
    df = make_single_key_df(spark, [0, 900, 1000, 1000, 1000])
    assert (
        collect_grant_times(apply(df, replace(LIMITER, burst=2, period=1000))) == grants
    )


@pytest.mark.parametrize("load", ARRIVAL_GAPS)
def test_fixed_window_across_slices(spark, tiny_slices, load):
    arrivals = generate_arrivals(ARRIVAL_GAPS[load])
    result = throttle_fixed_window(make_single_key_df(spark, arrivals), LIMITER)
    assert collect_grant_times(result) == brute_force.fixed_window(arrivals, 4, 100)


@pytest.mark.parametrize("load", ARRIVAL_GAPS)
def test_load_shedding_across_slices(spark, tiny_slices, load):
    arrivals = generate_arrivals(ARRIVAL_GAPS[load])
    rng = random.Random(1)
    deadlines = [rng.choice([None, time, time + 100, time + 300]) for time in arrivals]
    result = throttle_with_deadlines(
        make_single_key_df(spark, arrivals, deadlines), LIMITER, F.col("deadline")
    )
    assert collect_grant_times(result) == brute_force.simulate_load_shedding(
        list(zip(arrivals, deadlines)), 4, 100
    )


def test_fixed_window_handles_ties_across_many_slices(spark, tiny_slices):
    arrivals = [0] * 200 + [150] * 200
    result = throttle_fixed_window(
        make_single_key_df(spark, arrivals), replace(LIMITER, tiebreak=[])
    )
    assert sorted(collect_grant_times(result)) == brute_force.fixed_window(
        arrivals, 4, 100
    )


@pytest.mark.parametrize(
    "arrivals",
    [
        generate_arrivals(ARRIVAL_GAPS["far over the limit"], 4000),
        generate_arrivals([100], 4000),
        generate_arrivals([20], 4000),
        [0] * 70 + generate_arrivals([20], 4000),
    ],
    ids=[
        "long backlog",
        "a fifth of the limit",
        "at the limit",
        "at the limit and behind",
    ],
)
def test_hot_key_converges_within_two_passes(spark, tiny_slices, monkeypatch, arrivals):
    slices_per_pass, run_pass = [], sequential._try

    def run_pass_spy(hot_df, slices, rule, opening_states):
        slices_per_pass.append(len(opening_states))
        return run_pass(hot_df, slices, rule, opening_states)

    monkeypatch.setattr(sequential, "_try", run_pass_spy)
    df = make_single_key_df(spark, arrivals)
    result = throttle_fixed_window(df, replace(LIMITER, burst=50, period=1000))
    assert slices_per_pass[0] > 20 and len(slices_per_pass) <= 2
    assert collect_grant_times(result) == brute_force.fixed_window(arrivals, 50, 1000)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 3, 4, 9, 10, 25]), min_size=8),
    st.integers(1, 4),
    st.data(),
)
def test_fixed_window_state_carries_across_split_and_predictions_are_exact(
    gaps, burst, data
):
    times = np.cumsum(gaps)
    split_index = data.draw(st.integers(1, len(gaps) - 1))
    kernel = kernels.FixedWindow(burst, period=10)
    head_grants, state = kernel.serve((), times[:split_index], None)
    tail_grants, closing_state = kernel.serve(state, times[split_index:], None)
    assert [*head_grants, *tail_grants] == brute_force.fixed_window(
        times.tolist(), burst, 10
    )
    assert kernel.predict(kernel.outline(times[split_index:], tail_grants), state) in (
        closing_state,
        None,
    )


def test_only_segments_with_missed_deadlines_are_processed_sequentially(
    spark, monkeypatch
):
    sequential_rows = []

    def apply_rule_spy(input_df, *args):
        sequential_rows.extend(collect_sorted(input_df, "time"))
        return sequential.apply_rule(input_df, *args)

    monkeypatch.setattr("sluiceway.operators.refill.apply_rule", apply_rule_spy)
    arrivals = sorted([0, 200, 399, 700] * 6)
    deadlines = [250 if time == 200 else time + 100 for time in arrivals]
    df = make_single_key_df(spark, arrivals, deadlines)
    result = throttle_with_deadlines(df, LIMITER, F.col("deadline"))
    assert collect_grant_times(result) == brute_force.simulate_load_shedding(
        list(zip(arrivals, deadlines)), 4, 100
    )
    assert sequential_rows == [(200,)] * 6 + [(399,)] * 6


def test_token_bucket_requires_integer_refill_interval(spark):
    with pytest.raises(ValueError, match="refill interval"):
        throttle_token_bucket(make_single_key_df(spark, [0]), replace(LIMITER, burst=3))


@pytest.mark.parametrize("max_wait", [0, 250])
def test_find_min_bursts_for_keys_spanning_many_chunks(spark, max_wait):
    traces = {
        load: generate_arrivals(gaps, size=150) for load, gaps in ARRIVAL_GAPS.items()
    }
    traces |= {None: generate_arrivals([3, 4], size=90), "single": [5]}
    rows = [(key, time, 100) for key, arrivals in traces.items() for time in arrivals]
    df = make_df(spark, rows, "key STRING, time BIGINT, period INT")
    result = find_min_bursts(df, ["key"], "time", "period", max_wait, chunk_rows=10)
    assert {key: metrics for key, *metrics in collect_sorted(result)} == {
        key: [len(arrivals), *brute_force.find_minimal_burst(arrivals, 100, max_wait)]
        for key, arrivals in traces.items()
    }
