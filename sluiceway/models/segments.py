"""Segments of clients with like traffic, as a basis for tiers of limits."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.operators.slices import running_max, with_running_aggregates
from sluiceway.rules import IDENTIFY_POLICY
from sluiceway.sources.scratch import materialize

FEATURES = ("log_requests", "identify_share", "rapid_share")

_POINTS_PER_TASK = 250_000
_MAX_ITERATIONS = 200
_MAX_FITS = 20


def build_traffic_features(routed: DataFrame, rapid_ms: int = 20) -> DataFrame:
    """Per client, its volume and the shares of its requests that identify or follow rapidly."""
    arrival = F.col("arrival_ms")
    requests = F.count("*")
    paced = with_running_aggregates(
        routed,
        ["client_id"],
        ["arrival_ms", "request_id"],
        {"previous_ms": running_max(arrival, inclusive=False)},
    )
    return paced.groupBy("client_id").agg(
        F.log(requests).alias("log_requests"),
        (
            F.count_if(F.col("quota_type") == IDENTIFY_POLICY.quota_type) / requests
        ).alias("identify_share"),
        (F.count_if(arrival - F.col("previous_ms") <= rapid_ms) / requests).alias(
            "rapid_share"
        ),
    )


def segment_clients(features: DataFrame, segments: int = 4) -> DataFrame:
    """Add ``segment``, found by k-means on the standardized features and numbered by volume.

    The model is fitted to the distinct points, weighted by their clients and laid out in a fixed
    way, so the grouping depends neither on the order of the rows nor on the size of the cluster.
    """
    features = materialize(features)
    point_count, *deviations = features.agg(
        F.count_distinct(*FEATURES),
        *(F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in FEATURES),
    ).first()
    segments = min(segments, point_count)
    if segments < 2:
        return features.withColumn("segment", F.lit(0))

    scaled = (
        F.col(name) / spread for name, spread in zip(FEATURES, deviations) if spread
    )
    vector = array_to_vector(F.array(*scaled))
    points = (
        features.groupBy(*FEATURES)
        .agg(F.count("*").alias("clients"))
        .repartition(point_count // _POINTS_PER_TASK + 1, *FEATURES)
        .sortWithinPartitions(*FEATURES)
    )
    model = _fit_without_empty_segments(points.withColumn("features", vector), segments)
    centres = [tuple(centre) for centre in model.clusterCenters()]
    numbers = F.lit([sorted(centres).index(centre) for centre in centres])
    return model.transform(features.withColumn("features", vector)).select(
        *features.columns, numbers[F.col("prediction")].alias("segment")
    )


def _fit_without_empty_segments(points: DataFrame, segments: int) -> KMeansModel:
    """On few points k-means can leave a segment empty; it is then started from other centres."""
    kmeans = KMeans(k=segments, weightCol="clients", maxIter=_MAX_ITERATIONS)
    for seed in range(_MAX_FITS):
        model = (
            kmeans.setSeed(seed)
            .setInitMode("random" if seed else "k-means||")
            .fit(points)
        )
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(f"k-means left a segment empty in each of {_MAX_FITS} fits")
