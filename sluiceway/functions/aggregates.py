"""Aggregations over ``wait_ms`` shared across reports. Rows without a grant are ignored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def delayed_count() -> Column:
    """Count the requests with a positive wait time."""
    return F.count_if(F.col("wait_ms") > 0).alias("delayed")


def total_wait() -> Column:
    """Return the total wait time, or 0 if there are no non-null values."""
    return F.coalesce(F.sum("wait_ms"), F.lit(0)).alias("total_wait_ms")


def max_wait() -> Column:
    """Return the maximum wait time, or null if there are no non-null values."""
    return F.max("wait_ms").alias("max_wait_ms")


def sum_columns(*names: str) -> list[Column]:
    """Sum each column and keep its name, for rolling metrics up to a coarser grain."""
    return [F.sum(name).alias(name) for name in names]
