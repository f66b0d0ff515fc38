"""Exact percentiles of groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.operators.slices import SLICE, SlicePlan, running_sum
from sluiceway.sources.scratch import materialize


def value_distribution(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a cumulative histogram for exact statistics, with one row per group and distinct value.

    ``frequency`` counts the rows with that value, ``at_or_below`` is the cumulative non-null count,
    and ``group_size`` is the group's total non-null count. Null values get their own row.
    """
    histogram = materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("frequency"))
    )
    non_null_count = F.when(F.col(value_col).isNotNull(), F.col("frequency"))
    group_sizes = histogram.groupBy(*keys).agg(
        F.sum(non_null_count).alias("group_size")
    )
    slices = SlicePlan.plan(histogram, keys, [value_col])
    cumulative_df = slices.scan(
        slices.label(histogram), {"at_or_below": running_sum(non_null_count)}
    )
    return (
        slices.attach(cumulative_df, group_sizes, "_group")
        .select("*", "_group.*")
        .drop(SLICE, "_group")
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile of a :func:`value_distribution`."""
    reaches_rank = F.col("at_or_below") * 100 >= F.col("group_size") * percent
    return F.min(F.when(reaches_rank, F.col(value_col)))
