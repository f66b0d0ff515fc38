"""Skew-aware joins against lookup tables with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.operators.slices import SlicePlan

MAX_BROADCAST_ROWS = 100_000
# Broadcast threshold for tables with a few numeric columns (tens of megabytes at this size).
MAX_NARROW_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Count a DataFrame expected to be small and add a broadcast hint if it is within the limit.

    Larger ones are shuffled, and adaptive query execution splits the other side's skewed partitions.
    """
    return F.broadcast(df) if df.count() <= (max_rows or MAX_BROADCAST_ROWS) else df


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str | SlicePlan
) -> DataFrame:
    """Left-join a lookup table with one row per key, splitting hot keys on column ``spread_by``.

    Adaptive query execution doesn't split a skewed join whose other side is aggregated by the join
    key, as most lookup tables are. The join is null-safe. Pass an existing ``SlicePlan`` as
    ``spread_by`` to avoid scanning ``df`` for a sample.
    """
    slice_plan = (
        SlicePlan.plan(df, keys, [spread_by])
        if isinstance(spread_by, str)
        else spread_by
    )
    if set(slice_plan.keys) != set(keys):
        raise ValueError("the slices must be planned for the keys of the lookup")
    return slice_plan.attach(slice_plan.label(df), lookup, "_found").select(
        *df.columns, "_found.*"
    )
