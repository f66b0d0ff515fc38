"""Demand metrics and models for capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluiceway.models.drift import fit_clock_drift
from sluiceway.models.forecast import forecast_hourly_demand
from sluiceway.models.segments import segment_clients, build_traffic_features
from sluiceway.models.slow_replies import score_slow_replies
from sluiceway.reports import demand
from sluiceway.service.admission import admit_requests, route_requests
from sluiceway.service.grants import grant_requests
from sluiceway.sources.scratch import scratch_folder
from sluiceway.sources.tables import read_request_log, read_table


def _read_routed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all routed requests, including expired ones."""
    return route_requests(read_request_log(spark, data_dir))


def active_clients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per quota type and day, then estimate daily and weekly active clients."""
    sketches = demand.build_daily_client_sketches(
        _read_routed_requests(spark, data_dir)
    )
    stored = (scratch_folder(spark, "active-clients") / "sketches").publish(sketches)
    return demand.estimate_active_clients(stored)


def heavy_clients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients that send more than 1% of a quota type's daily requests."""
    return demand.find_heavy_hitters(_read_routed_requests(spark, data_dir))


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a client's request volume spikes relative to the preceding day."""
    return demand.detect_demand_spikes(_read_routed_requests(spark, data_dir))


def limiter_state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly counts of all limiters and of those that have been idle for a day."""
    return demand.compute_limiter_growth(
        admit_requests(read_request_log(spark, data_dir))
    )


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly demand for the log's last two days."""
    return forecast_hourly_demand(_read_routed_requests(spark, data_dir))


def client_traffic_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build traffic features for each client and assign it to one of four segments."""
    return segment_clients(
        build_traffic_features(_read_routed_requests(spark, data_dir))
    )


def slow_reply_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a slow reply for requests in the log's last three days."""
    observed = read_table(spark, data_dir, "observed_replies")
    return score_slow_replies(
        grant_requests(read_request_log(spark, data_dir)), observed
    )


def cluster_clock_drift_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cluster's clock drift in milliseconds per day."""
    return fit_clock_drift(_read_routed_requests(spark, data_dir))
