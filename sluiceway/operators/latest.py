"""Deduplication that keeps the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``.

    Uses an aggregate so that partial aggregation reduces heavy keys before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_winner")
    return (
        rows.groupBy(*keys)
        .agg(latest_row)
        .select(*keys, "_winner.*")
        .select(rows.columns)
    )
