"""Exact integer arithmetic on epoch timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def floor_to(value: Column | str, step: Column | int) -> Column:
    """Round ``value`` down to the nearest multiple of ``step``."""
    return _to_column(value) - F.pmod(_to_column(value), F.lit(step))


def floor_div(value: Column | str, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity, without casting to double."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def utc_date(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(epoch_ms, DAY_MS).cast("int"))
