"""Reports on quota demand by client and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.functions.times import HOUR_MS, floor_div, utc_date
from sluiceway.operators.ranking import top_n_per_group
from sluiceway.operators.slices import running_sum, with_running_aggregates
from sluiceway.service.grants import QUOTA_KEYS
from sluiceway.sources.scratch import materialize

# Sketches of 2**14 registers take about 8 kB and have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def build_daily_client_sketches(routed_df: DataFrame) -> DataFrame:
    """Compute the request count and a HyperLogLog sketch of clients per quota type and day."""
    # Hash the ID because the sketch skips empty strings, which are valid client IDs.
    client_sketch = F.hll_sketch_agg(F.xxhash64("client_id"), _HLL_LG_CONFIG_K)
    return routed_df.groupBy(
        "quota_type", utc_date("arrival_ms").alias("arrival_date")
    ).agg(F.count("*").alias("requests"), client_sketch.alias("sketch"))


def estimate_active_clients(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day active clients from the daily sketches."""
    is_same_day = F.col("days_later") == 0
    return (
        sketches_df.withColumn("days_later", F.explode(F.lit(list(range(7)))))
        .groupBy(
            "quota_type", F.date_add("arrival_date", "days_later").alias("arrival_date")
        )
        .agg(
            F.max(F.when(is_same_day, F.col("requests"))).alias("requests"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "day_clients"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_clients"),
        )
        .where(F.col("requests").isNotNull())
    )


def find_heavy_hitters(routed_df: DataFrame, share_denominator: int = 100) -> DataFrame:
    """Find clients that send more than ``1 / share_denominator`` of a quota type's daily requests.

    Partial aggregation per client before the shuffle makes exact counts about as cheap as a
    frequency sketch, so ``estimated_requests`` is exact.
    """
    group_keys = ("quota_type", "arrival_date")
    counts_df = routed_df.groupBy(
        "quota_type", utc_date("arrival_ms").alias("arrival_date"), "client_id"
    ).agg(F.count("*").alias("estimated_requests"))
    # Fewer than N clients can each exceed a 1/N share, so the top N includes all of them.
    return (
        top_n_per_group(
            counts_df,
            group_keys,
            "estimated_requests",
            "client_id",
            places=share_denominator,
        )
        .withColumnRenamed("group_total", "day_requests")
        .where(F.col("estimated_requests") * share_denominator > F.col("day_requests"))
        .select(*group_keys, "client_id", "day_requests", "estimated_requests")
    )


def detect_demand_spikes(
    routed_df: DataFrame,
    baseline_hours: int = 24,
    z_threshold: int = 4,
    min_requests: int = 50,
) -> DataFrame:
    """Find hours in which a client's demand exceeds ``z_threshold`` against its trailing baseline.

    Hours with no requests count as 0. Hours without a full baseline in the log are skipped. The
    window runs over hourly counts, so its size doesn't depend on a client's traffic.
    """
    routed_df = routed_df.withColumn("hour", floor_div("arrival_ms", HOUR_MS))
    first_eligible_hour = routed_df.agg(F.min("hour") + baseline_hours).scalar()
    baseline_window = (
        Window.partitionBy(*QUOTA_KEYS)
        .orderBy("hour")
        .rangeBetween(-baseline_hours, -1)
    )
    # Scale by the number of hours to keep the comparison in integers and avoid rounding errors.
    count = F.col("requests").cast("decimal(15, 0)")
    total = F.col("total").cast("decimal(17, 0)")
    scaled_deviation = count * baseline_hours - total
    scaled_variance = F.col("squares") * baseline_hours - total * total
    is_spike = (scaled_deviation > 0) & (
        scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2
    )
    return (
        routed_df.groupBy(*QUOTA_KEYS, "hour")
        .agg(F.count("*").alias("requests"))
        .withColumns(
            {
                "total": F.sum(count).over(baseline_window),
                "squares": F.sum(count * count).over(baseline_window),
            }
        )
        .fillna({"total": 0, "squares": 0})
        .where(
            (F.col("hour") >= first_eligible_hour)
            & (F.col("requests") >= min_requests)
            & is_spike
        )
        .select(
            "quota_type",
            "client_id",
            (F.col("hour") * HOUR_MS).alias("hour_ms"),
            "requests",
            (total.cast("double") / baseline_hours).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / baseline_hours).alias("baseline_sd"),
        )
    )


def compute_limiter_growth(
    admitted_df: DataFrame, idle_after_hours: int = 24
) -> DataFrame:
    """Count the new, cumulative, active and idle rate limiters per hour."""
    deltas_df = materialize(_build_limiter_deltas(admitted_df, idle_after_hours))
    first_hour, last_hour = (
        deltas_df.where("woken > 0").agg(F.min("hour"), F.max("hour")).first()
    )
    hours_df = admitted_df.sparkSession.range(
        *((0, 0) if first_hour is None else (first_hour, last_hour + 1))
    )
    cumulative_df = with_running_aggregates(
        hours_df.toDF("hour").join(deltas_df, "hour", "left").fillna(0),
        [],
        ["hour"],
        {
            "limiters": running_sum(F.col("created")),
            "active": running_sum(F.col("woken") - F.col("lapsed")),
        },
    )
    return cumulative_df.select(
        (F.col("hour") * HOUR_MS).alias("hour_ms"),
        "created",
        "limiters",
        "active",
        (F.col("limiters") - F.col("active")).alias("idle"),
    )


def _build_limiter_deltas(admitted_df: DataFrame, idle_after_hours: int) -> DataFrame:
    """Count new limiters and the starts and ends of active intervals per hour.

    Each hour with requests starts an interval that ends at the limiter's next such hour or at its
    idle timeout, whichever comes first.
    """
    hour = F.col("hour")
    limiter_window = Window.partitionBy(*QUOTA_KEYS).orderBy(hour)
    end_hour = F.least(F.lead(hour).over(limiter_window), hour + idle_after_hours)
    intervals_df = (
        admitted_df.select(*QUOTA_KEYS, floor_div("arrival_ms", HOUR_MS).alias("hour"))
        .distinct()
        .withColumns(
            {
                "is_first": F.lag(hour).over(limiter_window).isNull(),
                "ends": F.array(hour, end_hour),
            }
        )
    )
    is_start = F.col("end") == 0
    return (
        intervals_df.select("is_first", F.posexplode("ends").alias("end", "hour"))
        .groupBy(hour)
        .agg(
            F.count_if(is_start & F.col("is_first")).alias("created"),
            F.count_if(is_start).alias("woken"),
            F.count_if(~is_start).alias("lapsed"),
        )
    )
