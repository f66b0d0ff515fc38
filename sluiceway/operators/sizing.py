"""Find the minimum burst that keeps each key's waits within a limit.

A larger burst never increases a wait, so small keys are solved by binary search in one task.

Larger keys are read in chunks, and each chunk's minimum burst is a lower bound for the whole key.
The distributed throttle then tests that bound. If it fails, the span of arrivals around the longest
wait gives a higher bound, because the span's rows must fit into the periods available to them.
The first bound that meets the limit is the result, usually after one to three iterations.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sluiceway.functions.times import floor_div
from sluiceway.operators import kernels
from sluiceway.operators.joins import broadcast_if_small
from sluiceway.operators.sequential import sort_for_kernel
from sluiceway.operators.slices import slice_rows
from sluiceway.operators.throttle import Limiter, throttle
from sluiceway.sources.scratch import materialize

CHUNK_ROWS = 262_144
_METRIC_COLUMNS = ("requests", "min_burst", "max_wait_ms")


def find_min_bursts(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    period_col: str,
    max_wait: int,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return each key's ``requests`` count, ``min_burst`` and the ``max_wait_ms`` at that burst."""
    if max_wait < 0:
        raise ValueError(f"the longest wait must not be negative: {max_wait}")
    keys = list(keys)
    arrivals = df.select(
        *keys,
        F.col(time_col).cast("long").alias("_time"),
        F.col(period_col).cast("long").alias("_period"),
    )
    slices, labelled_df = slice_rows(arrivals, keys, ["_time"])
    metric_fields = (StructField(name, LongType()) for name in _METRIC_COLUMNS)
    chunk_metrics = sort_for_kernel(labelled_df, slices).mapInArrow(
        lambda batches: kernels.size_bursts(batches, keys, max_wait, chunk_rows),
        StructType([*arrivals.select(keys).schema, *metric_fields]),
    )
    key_metrics = materialize(
        chunk_metrics.groupBy(*keys).agg(
            F.sum("requests").alias("requests"),
            F.max("min_burst").alias("min_burst"),
            F.max("max_wait_ms").alias("max_wait_ms"),
            (F.count("*") == 1).alias("_is_whole"),
        )
    )
    results = [key_metrics.where("_is_whole").drop("_is_whole")]
    key_struct = F.struct(*keys).alias("_key")
    lower_bounds = key_metrics.where(~F.col("_is_whole")).select(
        key_struct, "min_burst"
    )
    while not lower_bounds.isEmpty():
        pending_df = arrivals.select("*", key_struct).join(
            broadcast_if_small(lower_bounds), "_key"
        )
        grants, trial_metrics = _try(pending_df, keys)
        is_within_limit = F.col("max_wait_ms") <= max_wait
        results.append(
            trial_metrics.where(is_within_limit).select("_key.*", *_METRIC_COLUMNS)
        )
        # Find the max-burst span anchored at the longest wait, then repeat from its other endpoint.
        spans = _find_max_burst_span(
            grants, trial_metrics.where(~is_within_limit), max_wait
        )
        lower_bounds = materialize(
            _find_max_burst_span(grants, spans, max_wait).drop("_end")
        )
    return reduce(DataFrame.unionByName, results)


def _try(arrivals: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Return the grants at ``min_burst`` and per-key metrics, with the max-wait row as ``_end``."""
    limiter = Limiter(keys, "_time", [], "min_burst", "_period")
    grants = materialize(
        throttle(materialize(arrivals.drop("_key")), limiter).drop("grant_ms")
    )
    grants = grants.withColumn("_key", F.struct(*keys))
    # Break ties by hash so that no input ordering can cause slow convergence.
    wait_order = F.struct("wait_ms", F.xxhash64("position"))
    trial_metrics = grants.groupBy("_key", "min_burst").agg(
        F.count("*").alias("requests"),
        F.max("wait_ms").alias("max_wait_ms"),
        F.max_by(F.struct("_time", "position"), wait_order).alias("_end"),
    )
    return grants, materialize(trial_metrics)


def _find_max_burst_span(
    grants: DataFrame, endpoints: DataFrame, max_wait: int
) -> DataFrame:
    """Find each key's span anchored at ``_end`` that requires the largest burst.

    Returns that burst as ``min_burst`` and the span's other endpoint as ``_end``.
    """
    row_distance = F.abs(F.col("position") - F.col("_end.position"))
    duration = F.abs(F.col("_time") - F.col("_end._time"))
    required_burst = (
        floor_div(row_distance, floor_div(duration + max_wait, F.col("_period")) + 1)
        + 1
    )
    return (
        grants.join(broadcast_if_small(endpoints.select("_key", "_end")), "_key")
        .groupBy("_key")
        .agg(
            F.max(required_burst).alias("min_burst"),
            F.max_by(F.struct("_time", "position"), required_burst).alias("_end"),
        )
    )
