"""Partitioning helpers that distribute global orderings and skewed groups across tasks."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluiceway.operators.joins import broadcast_if_small
from sluiceway.operators.search import INSERTION_POINT, binary_search
from sluiceway.operators.slices import cumulative_window
from sluiceway.session import get_shuffle_partitions
from sluiceway.sources.scratch import materialize

RANGE_ID = "_part"
_MAX_RANGES = 65_536
_SHARDS_PER_TASK = 8


def large_literal(values: object, data_type: str) -> Column:
    """Build a large literal of the given type, sent to Spark as a single JSON string."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def get_num_ranges(spark: SparkSession) -> int:
    """Return the number of ranges to partition into: several per task, to balance task sizes."""
    return min(8 * get_shuffle_partitions(spark), _MAX_RANGES)


def with_bucket(
    df: DataFrame, output_col: str, value: Column, boundaries: Sequence, data_type: str
) -> DataFrame:
    """Add a bucket index: the number of ascending ``boundaries`` at or below ``value``.

    Values and boundaries are compared as ``data_type``.
    """
    boundary_array = large_literal(list(boundaries), f"ARRAY<{data_type}>")
    bucketed_df = binary_search(
        df, boundary_array, len(boundaries), value.cast(data_type), df.columns
    )
    return bucketed_df.withColumnRenamed(INSERTION_POINT, output_col)


def with_range_id(df: DataFrame, value_col: str) -> DataFrame:
    """Add ``RANGE_ID``, which splits a numeric column into ascending ranges of similar row count."""
    num_ranges = get_num_ranges(df.sparkSession)
    probabilities = large_literal(
        [i / num_ranges for i in range(1, num_ranges)], "ARRAY<DOUBLE>"
    )
    quantiles = F.percentile_approx(
        F.col(value_col).cast("double"), probabilities, 4 * num_ranges
    )
    boundaries = df.agg(quantiles).first()[0] or []
    return with_bucket(df, RANGE_ID, F.col(value_col), boundaries, "DOUBLE")


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[str | Column],
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` for each key. Keys must not be null.

    ``RANGE_ID`` must split the sort order into ascending ranges. Each range is summed independently,
    and only one total per range is carried forward within a key. The input is read twice.
    """
    totals_df = df.groupBy(*keys, RANGE_ID).agg(F.sum(value).alias("_total"))
    # With no keys, a zero that Spark cannot constant-fold is the whole table's partition key.
    key_window = Window.partitionBy(*keys, F.pmod(RANGE_ID, F.lit(1))).orderBy(RANGE_ID)
    range_offset = F.sum("_total").over(cumulative_window(key_window)) - F.col("_total")
    local_sum = (
        F.sum(value).over(
            cumulative_window(Window.partitionBy(*keys, RANGE_ID).orderBy(*order))
        )
        - value
    )
    joined_df = df.join(
        totals_df.select(*keys, RANGE_ID, range_offset.alias("_carry")),
        [*keys, RANGE_ID],
    )
    return joined_df.select(
        *df.columns, (F.col("_carry") + local_sum).alias(output_col)
    )


@dataclass(frozen=True)
class ShardPlan:
    """Assigns groups to shards of similar weight, combining small groups and splitting large ones.

    ``groups`` holds each key, its row count (``members``) and its number of splits (``spread``).
    """

    key: str
    groups: DataFrame
    count: int

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        key: str,
        weight: Column,
        target_weight: int,
        min_members: int,
    ) -> ShardPlan:
        """Split groups by ``target_weight``, averaging at least ``min_members`` rows per split."""
        sizes_df = df.groupBy(key).agg(
            F.count("*").alias("members"), F.sum(weight).alias("weight")
        )
        target_splits = F.ceil(F.col("weight") / target_weight)
        num_splits = F.greatest(
            F.least(target_splits, F.floor(F.col("members") / min_members)), F.lit(1)
        )
        groups_df = materialize(sizes_df.withColumn("spread", num_splits))
        total_weight = groups_df.agg(F.sum("weight")).first()[0] or 0
        return cls(
            key,
            groups_df,
            total_weight // target_weight + get_shuffle_partitions(df.sparkSession),
        )

    @property
    def tasks(self) -> int:
        """The number of tasks to use for the shards, which are compute-heavy for their size."""
        spark = self.groups.sparkSession
        target_tasks = max(
            self.count // _SHARDS_PER_TASK, get_shuffle_partitions(spark)
        )
        return min(target_tasks, get_num_ranges(spark))

    def cut_groups(self) -> DataFrame:
        """Return the key and ``spread`` of each group with more than one split."""
        return self.groups.where("spread > 1").select(self.key, "spread")

    def with_spread(self, df: DataFrame) -> DataFrame:
        """Add ``spread``, the number of splits in each row's group."""
        joined_df = df.join(broadcast_if_small(self.cut_groups()), self.key, "left")
        return joined_df.fillna({"spread": 1})

    def of_piece(self, split_idx: Column) -> Column:
        """Return the shard id for a split of the row's group."""
        return F.pmod(F.pmod(F.xxhash64(self.key), self.count) + split_idx, self.count)

    def of_member(self, member: Column) -> Column:
        """Return the shard id for a member of the row's group."""
        return self.of_piece(F.pmod(F.xxhash64(self.key, member), "spread"))

    def of_group(self) -> Column:
        """Return an array of all shard ids for the row's group."""
        return F.transform(F.sequence(F.lit(0), F.col("spread") - 1), self.of_piece)
