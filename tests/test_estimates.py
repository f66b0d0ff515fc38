"""Compare sketch estimates with exact results and evaluate models on held-out data."""

import math
from collections import Counter
from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluiceway.functions.times import DAY_MS, HOUR_MS
from sluiceway.models.drift import fit_clock_drift
from sluiceway.models.forecast import forecast_hourly_demand
from sluiceway.models.segments import FEATURES, segment_clients
from sluiceway.models.slow_replies import score_slow_replies
from sluiceway.plans import auditing, planning
from sluiceway.service.admission import route_requests
from sluiceway.service.grants import grant_requests
from sluiceway.sources.schemas import QUOTA_REQUESTS_SCHEMA
from sluiceway.sources.tables import read_request_log, read_table
from tests.support.brute_force import group_by_key
from tests.support.frames import make_df, collect_sorted, run_sql
from tests.support.made_up import Request, make_requests


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, sample_data, odd_dir):
    return odd_dir if request.param == "odd" else f"{sample_data}/{request.param}"


def read_routed_requests(data_dir):
    query = "SELECT * FROM quota_requests WHERE request_key IN ('global', 'identify')"
    return [Request(*row) for row in run_sql(data_dir, query).fetchall()]


def test_active_client_estimates_are_within_five_percent(spark, data_dir):
    daily_requests = group_by_key(
        read_routed_requests(data_dir),
        lambda request: (
            request.request_key,
            date(1970, 1, 1) + timedelta(request.arrival_ms // DAY_MS),
        ),
    )
    result = collect_sorted(planning.active_clients_approx(spark, data_dir))
    assert [row[:3] for row in result] == sorted(
        (*key, len(group)) for key, group in daily_requests.items()
    )
    for quota_type, day, _, *estimates in result:
        for window_days, estimate in zip((1, 7), estimates):
            window = (
                daily_requests.get((quota_type, day - timedelta(lag)), [])
                for lag in range(window_days)
            )
            exact = len({request.client_id for group in window for request in group})
            assert abs(estimate - exact) <= 0.05 * exact


def test_latency_quantiles_are_within_rank_error(spark, data_dir):
    query = "SELECT request_id, min(reply_ms) FROM observed_replies GROUP BY ALL"
    first_reply_ms = dict(run_sql(data_dir, query).fetchall())
    answered = (
        request
        for request in read_routed_requests(data_dir)
        if request.request_id in first_reply_ms
    )
    groups = group_by_key(
        answered, lambda request: (request.request_key, request.source_cluster)
    )
    result = collect_sorted(auditing.reply_latency_quantiles_approx(spark, data_dir))
    assert {row[:2]: row[2] for row in result} == {
        key: len(group) for key, group in groups.items()
    }
    for quota_type, cluster, n, *estimates in result:
        group = groups[quota_type, cluster]
        latencies = sorted(
            first_reply_ms[request.request_id] - request.arrival_ms for request in group
        )
        for q, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(math.floor((q - 0.002) * n), 1)
            max_rank = math.ceil((q + 0.002) * n)
            assert estimate in latencies[min_rank - 1 : max_rank]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_mae_is_comparable_to_hourly_mean_baseline(spark, sample_data, scale):
    data_dir = f"{sample_data}/{scale}"
    counts = Counter(
        (request.request_key, request.arrival_ms // HOUR_MS)
        for request in read_routed_requests(data_dir)
    )
    days = sorted({hour // 24 for _, hour in counts})
    training_days = range(days[0], days[-1] - 1)
    holdout_hours = range(training_days.stop * 24, training_days.stop * 24 + 48)
    result = group_by_key(
        collect_sorted(planning.hourly_demand_forecast(spark, data_dir)),
        lambda row: row[0],
    )
    assert set(result) == {"global", "identify"}
    for quota_type, rows in result.items():
        actual = np.array([counts[quota_type, hour] for hour in holdout_hours])
        baseline = [
            fmean(counts[quota_type, d * 24 + h % 24] for d in training_days)
            for h in holdout_hours
        ]
        assert [row[1:3] for row in rows] == [
            (h * HOUR_MS, n) for h, n in zip(holdout_hours, actual)
        ]
        forecast = np.array([row[3] for row in rows])
        assert forecast.min() >= 0
        assert (
            np.abs(forecast - actual).mean() <= 1.25 * np.abs(baseline - actual).mean()
        )


def test_forecast_learns_weekend_effect_without_holdout_leakage(spark):
    def run_forecast(holdout_count):
        daily_counts = [1 if (day + 3) % 7 >= 5 else 8 for day in range(29)] + [
            holdout_count
        ] * 2
        arrivals = [
            day * DAY_MS for day, count in enumerate(daily_counts) for _ in range(count)
        ]
        routed_df = route_requests(
            make_df(spark, make_requests(arrivals), QUOTA_REQUESTS_SCHEMA)
        )
        return dict(
            collect_sorted(forecast_hourly_demand(routed_df), "hour_ms", "forecast")
        )

    hourly_forecast = run_forecast(1)
    friday = hourly_forecast[29 * DAY_MS]
    saturday = hourly_forecast[30 * DAY_MS]
    assert friday > 7.5 and saturday < 2.5
    assert run_forecast(500) == hourly_forecast


def test_segments_match_nearest_centroid_and_are_deterministic(
    spark, data_dir, tiny_slices
):
    segmented_df = planning.client_traffic_segments(spark, data_dir)
    result = collect_sorted(segmented_df)
    clients = sorted(
        group_by_key(
            read_routed_requests(data_dir), lambda request: request.client_id
        ).items()
    )
    features = np.array(
        [
            (
                math.log(len(requests)),
                fmean(request.request_key == "identify" for request in requests),
                (
                    np.diff(sorted(request.arrival_ms for request in requests)) <= 20
                ).sum()
                / len(requests),
            )
            for _, requests in clients
        ]
    )
    assert [row[0] for row in result] == [client for client, _ in clients]
    np.testing.assert_allclose([row[1:4] for row in result], features)

    points = features / features.std(axis=0)
    segments = np.array([row[4] for row in result])
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == segments
    ).all()
    assert (
        collect_sorted(segment_clients(segmented_df.drop("segment").repartition(5)))
        == result
    )


@pytest.mark.parametrize("distinct_points", [1, 2, 4, 5])
def test_segment_count_equals_distinct_points_up_to_k(spark, distinct_points):
    volumes = [0.0] * 1000 + [0.001, 0.002, 9.0, 9.001][: distinct_points - 1]
    schema = ", ".join(f"{name} DOUBLE" for name in FEATURES)
    result_df = segment_clients(
        make_df(spark, [(volume, 0.1, 0.1) for volume in volumes], schema)
    )
    assignments = collect_sorted(result_df.select("log_requests", "segment").distinct())
    assert len(assignments) == distinct_points
    assert {segment for _, segment in assignments} == set(
        range(min(distinct_points, 4))
    )


def test_predicts_slow_replies_without_data_leakage(spark, sample_data):
    data_dir = f"{sample_data}/sf0.01"
    result = collect_sorted(
        planning.slow_reply_model(spark, data_dir), "request_id", "slow", "score"
    )
    slow_scores, fast_scores = (
        np.array([row[2] for row in result if row[1] == label])
        for label in (True, False)
    )
    assert (
        0 <= min(slow_scores.min(), fast_scores.min())
        and max(slow_scores.max(), fast_scores.max()) <= 1
    )
    assert (np.sign(slow_scores[:, None] - fast_scores).mean() + 1) / 2 >= 0.9

    requests_df = read_request_log(spark, data_dir)
    last_day = requests_df.agg(F.max("arrival_ms")).first()[0] // DAY_MS
    truncated_df = requests_df.where(
        F.col("arrival_ms") < last_day * DAY_MS + 12 * HOUR_MS
    )
    holdout_df = make_df(
        spark, [(row[0], 0) for row in result], "request_id BIGINT, reply_ms BIGINT"
    )
    replies_df = read_table(spark, data_dir, "observed_replies").select(
        holdout_df.columns
    )
    rescored_df = score_slow_replies(
        grant_requests(truncated_df), replies_df.union(holdout_df)
    )
    scores = set(collect_sorted(rescored_df, "request_id", "score"))
    assert scores and scores < {(request_id, score) for request_id, _, score in result}


def test_clock_drift_fit_controls_for_client_timeouts(spark):
    def make_request(client, cluster, day, timeout_ms):
        arrival_ms = 1_700_000_000_000 + day * DAY_MS
        return Request(
            0, "global", client, cluster, arrival_ms, arrival_ms + timeout_ms - 40 * day
        )

    requests = [make_request("early", "drifting", day, 1000) for day in (0, 1, 2)]
    requests += [make_request("late", "drifting", day, 30_000) for day in (8, 9)]
    requests += [
        make_request("late", "drifting", 10, 10**9),
        *[make_request("a", "one instant", 0, 5)] * 2,
    ]
    result_df = fit_clock_drift(
        route_requests(make_df(spark, requests, QUOTA_REQUESTS_SCHEMA))
    )
    assert collect_sorted(result_df) == [
        ("drifting", 5, pytest.approx(-40)),
        ("one instant", 2, None),
    ]
