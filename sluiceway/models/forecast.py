"""Hourly demand forecasting, backtested on the last days of the request log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.times import HOUR_MS, floor_div
from sluiceway.sources.scratch import materialize

_HOURS_PER_DAY = 24
_MEAN_WEIGHT = 0.25
_MAX_DAY_FACTOR = 2.0


def forecast_hourly_demand(routed: DataFrame, held_out_days: int = 2) -> DataFrame:
    """Return ``actual`` and ``forecast`` counts per quota type and hour of the held-out days.

    The model trains only on earlier days. It scales the median count for each hour of day by a
    weekday or weekend factor. Medians make the forecast robust to one-off traffic spikes, while
    blending in the hourly mean accounts for spikes that recur.
    """
    counts = materialize(
        routed.groupBy(
            "quota_type", floor_div("arrival_ms", HOUR_MS).alias("hour")
        ).agg(F.count("*").alias("actual"))
    )
    day = floor_div("hour", _HOURS_PER_DAY)
    first_day, last_day = counts.agg(F.min(day), F.max(day)).fillna(0).first()
    is_training = day <= last_day - held_out_days

    hour_range = F.sequence(
        F.lit(first_day * _HOURS_PER_DAY).cast("long"),
        F.lit((last_day + 1) * _HOURS_PER_DAY - 1),
    )
    hourly_demand = (
        counts.where(is_training)
        .select("quota_type")
        .distinct()
        .withColumn("hour", F.explode(hour_range))
        .join(counts, ["quota_type", "hour"], "left")
        .fillna({"actual": 0})
        .withColumn("day", day)
        .withColumn("hour_of_day", F.pmod("hour", F.lit(_HOURS_PER_DAY)))
        .withColumn(
            "is_weekend", F.weekday(F.date_from_unix_date(day.cast("int"))) >= 5
        )
    )
    training = hourly_demand.where(is_training)
    hourly_profile = training.groupBy("quota_type", "hour_of_day").agg(
        F.avg("actual").alias("mean"), F.median("actual").alias("median")
    )
    day_factor = F.when(F.col("is_weekend"), F.col("weekend")).otherwise(
        F.col("weekday")
    )
    forecast = (
        _MEAN_WEIGHT * F.col("mean") + (1 - _MEAN_WEIGHT) * F.col("median") * day_factor
    )
    return (
        hourly_demand.where(~is_training)
        .join(hourly_profile, ["quota_type", "hour_of_day"])
        .join(_compute_day_factors(training), "quota_type")
        .withColumns({"hour_ms": F.col("hour") * HOUR_MS, "forecast": forecast})
        .select("quota_type", "hour_ms", "actual", "forecast")
    )


def _compute_day_factors(training: DataFrame) -> DataFrame:
    """Return ``weekday`` and ``weekend`` median demand relative to the daily median, per type."""
    is_weekend = F.col("is_weekend")

    def compute_factor(day_filter: Column) -> Column:
        median_demand = F.percentile_approx(F.when(day_filter, F.col("total")), 0.5)
        ratio = F.coalesce(
            F.try_divide(median_demand, F.percentile_approx("total", 0.5)), F.lit(1.0)
        )
        return F.least(ratio, F.lit(_MAX_DAY_FACTOR))

    daily_totals = training.groupBy("quota_type", "day", is_weekend).agg(
        F.sum("actual").alias("total")
    )
    return daily_totals.groupBy("quota_type").agg(
        compute_factor(~is_weekend).alias("weekday"),
        compute_factor(is_weekend).alias("weekend"),
    )
