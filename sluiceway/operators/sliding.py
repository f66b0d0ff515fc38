"""Exact counts over a sliding time window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.functions.times import floor_div

_PERIODS_PER_BLOCK = 64
_ONE_PERIOD = 2**56


def trailing_counts(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    period: Column,
    *aggregates: Column,
) -> DataFrame:
    """For each key and distinct time t, count the rows at t and those in ``(t - period, t]``.

    Returns the keys, the time, any additional ``aggregates`` of the rows at t, ``at_instant`` and
    ``in_period``. ``period`` may reference key columns.

    Rows with equal timestamps are pre-aggregated before the first shuffle. They are then partitioned
    into time blocks, each overlapping the previous block by one period, so a window partition holds
    a bounded number of timestamps regardless of key skew.
    """
    timestamp = F.col(time_col)
    block_id = F.col("_block")
    block_width = period * _PERIODS_PER_BLOCK
    primary_block_id = floor_div(timestamp, block_width)
    block_ids = F.sequence(
        primary_block_id, floor_div(timestamp + period - 1, block_width)
    )
    # A range frame needs constant bounds, so normalize every period to the same width.
    period_in_block = floor_div(timestamp, period) - block_id * _PERIODS_PER_BLOCK
    normalized_time = period_in_block * _ONE_PERIOD + F.pmod(timestamp, period)
    block_window = Window.partitionBy(block_id, *keys).orderBy("_stretched")

    def count_until(offset: int) -> Column:
        frame = block_window.rangeBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum("at_instant").over(frame), F.lit(0))

    return (
        df.groupBy(*keys, time_col)
        .agg(*aggregates, F.count("*").alias("at_instant"))
        .withColumn("_block", F.explode(block_ids))
        .withColumn("_stretched", normalized_time)
        .repartition(block_id, *keys)
        .withColumn("in_period", count_until(0) - count_until(-_ONE_PERIOD))
        .where(block_id == primary_block_id)
        .drop("_block", "_stretched")
    )


def violation_count(burst: Column) -> Column:
    """Count the rows at each timestamp that exceed the limit of ``burst`` rows per sliding period.

    Apply to the output of :func:`trailing_counts`.
    """
    return F.least(
        F.col("at_instant"), F.greatest(F.col("in_period") - burst, F.lit(0))
    )
