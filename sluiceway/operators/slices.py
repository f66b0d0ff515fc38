"""Per-key running aggregates that stay parallel under data skew.

A window partitioned by key sends all of a key's rows to one task, and salting would break their
order. Instead, each heavy (skewed) key is range-partitioned into slices of roughly equal size.
Each slice is scanned independently and then combined with the aggregate of the preceding slices.
Light keys are not split, and with no heavy keys a scan is a plain window with one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise, starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sluiceway.operators.search import INSERTION_POINT, binary_search
from sluiceway.session import get_shuffle_partitions
from sluiceway.sources.scratch import materialize
from sluiceway.sources.sizes import estimate_source_row_count

# Slice IDs of heavy keys start at 0 and are consecutive within a key. The slice ID of a light key
# is a negative hash of the key.
SLICE = "_slice"
_ROW_NUMBER = "_row_number"
LABEL_COLUMNS = (SLICE, _ROW_NUMBER)

# A key below this size takes about a second in one task, less than the overhead of splitting it.
MIN_HEAVY_ROWS_SETTING = "spark.sluiceway.minHeavyKeyRows"
DEFAULT_MIN_HEAVY_ROWS = 262_144

MAX_SPLIT_POINTS = 65_536
_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 32
# Oversampling factor: one sample is enough even if filters keep only one in this many rows.
_SPARE_SAMPLES = 8


def is_heavy_key() -> Column:
    """Return a predicate that matches labelled rows of heavy keys."""
    return F.col(SLICE) >= 0


def cumulative_window(window: WindowSpec, inclusive: bool = True) -> WindowSpec:
    """Set the frame from the first row to the current row, or the previous row if exclusive."""
    return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


@dataclass(frozen=True)
class RunningAggregate:
    """A per-key cumulative aggregate of ``value``, including the current row if ``inclusive``."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    inclusive: bool


def running_sum(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Define a running sum, which is null until the first non-null value."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.coalesce(a + b, a, b), inclusive
    )


def running_max(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Define a running maximum. An exclusive maximum of the order column acts like ``lag``."""
    return RunningAggregate(value, F.max, F.greatest, inclusive)


def running_min(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Define a running minimum."""
    return RunningAggregate(value, F.min, F.least, inclusive)


@dataclass(frozen=True)
class SlicePlan:
    """Split points for a table's heavy keys. They affect partition balance only, never results.

    ``heavy_keys`` holds the slice IDs of each split key. ``has_long_tie`` is true if more rows than
    fit in a slice share the same key and order values, so no split point can separate them.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None = None
    heavy_keys: tuple[range, ...] = ()
    has_long_tie: bool = False

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slices_per_task: int = _SLICES_PER_TASK,
    ) -> SlicePlan:
        """Choose split points for keys with more rows than an average shuffle partition.

        Unless its sources are small, ``df`` is read here for sampling and again by ``scan``, so
        materialize it first if it is expensive to compute. Without keys, all rows form one group.
        """
        spark = df.sparkSession
        base_plan = cls(tuple(dict.fromkeys(keys)), tuple(dict.fromkeys(order)))
        splits = base_plan._find_cuts(df, slices_per_task)
        if not splits:
            return base_plan
        offsets = list(
            accumulate((n + 1 for n in splits["_cut_count"].to_pylist()), initial=0)
        )
        splits_with_offsets = splits.append_column("_first_slice", [offsets[:-1]])
        return replace(
            base_plan,
            cuts=spark.createDataFrame(splits_with_offsets),
            heavy_keys=tuple(starmap(range, pairwise(offsets))),
            has_long_tie=any(splits["_has_tie"].to_pylist()),
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column. Rows with equal key and order values share a slice."""
        hashed_df = df.withColumn(SLICE, _light_key_slice_id(self._key))
        if self.cuts is None:
            return hashed_df
        indexed_df = binary_search(
            self._join_by_slice(hashed_df, F.broadcast(self.cuts)),
            ascending=F.col("_cuts"),
            max_size=max(map(len, self.heavy_keys)) - 1,
            value=F.struct(*self.order),
            keep=[*hashed_df.columns, "_first_slice"],
        )
        slice_id = F.coalesce(F.col("_first_slice") + F.col(INSERTION_POINT), SLICE)
        return indexed_df.select(*df.columns, slice_id.alias(SLICE))

    def spread(self, labelled_df: DataFrame) -> DataFrame:
        """Repartition labelled rows so that each slice is in a single partition."""
        if self.cuts is None:
            return labelled_df.repartition(SLICE)
        # Set the partition count: heavy keys compress so well that AQE might coalesce their slices.
        return labelled_df.repartition(
            get_shuffle_partitions(labelled_df.sparkSession), SLICE
        )

    def window(self, *partition_cols: str) -> WindowSpec:
        """Return an ordered window partitioned by slice, any ``partition_cols`` and the keys."""
        return Window.partitionBy(SLICE, *partition_cols, *self.keys).orderBy(
            *self.order
        )

    def scan(
        self, labelled_df: DataFrame, *steps: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Add running aggregates using one shuffle. A step may use columns from earlier steps."""
        # The first step's totals don't depend on order, so compute them before the shuffle.
        df = self.spread(labelled_df)
        carry_source = labelled_df
        for aggregates in steps:
            df = df.withColumns(
                {
                    name: agg.aggregate(agg.value).over(
                        cumulative_window(self.window(), agg.inclusive)
                    )
                    for name, agg in aggregates.items()
                }
            )
            if self.cuts is not None:
                carry_df = F.broadcast(self._carry(carry_source, aggregates))
                combined_cols = {
                    name: agg.combine(F.col(name), F.col("_carry")[name])
                    for name, agg in aggregates.items()
                }
                df = (
                    df.join(carry_df, SLICE, "left")
                    .withColumns(combined_cols)
                    .select(df.columns)
                )
            carry_source = df
        return df

    def attach(
        self, df: DataFrame, per_key_df: DataFrame, output_col: str
    ) -> DataFrame:
        """Join each key's ``per_key_df`` row as a struct, without reshuffling slice-partitioned rows."""
        value_cols = [
            column for column in per_key_df.columns if column not in self.keys
        ]
        per_key_df = per_key_df.withColumn(SLICE, _light_key_slice_id(self._key))
        slice_id = F.col(SLICE)
        if self.cuts is not None:
            per_key_df = self._join_by_slice(per_key_df, F.broadcast(self.cuts))
            first_slice = F.col("_first_slice")
            heavy_slices = F.sequence(first_slice, first_slice + F.col("_cut_count"))
            slice_id = F.explode(F.coalesce(heavy_slices, F.array(slice_id)))
        lookup_df = per_key_df.select(
            slice_id.alias("_home"),
            self._key.alias("_owner"),
            F.struct(*value_cols).alias(output_col),
        )
        return self._join_by_slice(df, lookup_df)

    def _join_by_slice(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left-join a lookup table on its slice ID (``_home``) and key (``_owner``)."""
        # Matching the key with a range predicate leaves the slice ID as the only equi-join key.
        # This preserves the partitioning, and a single numeric key is much faster to look up.
        key_matches = self._key.between(F.col("_owner"), F.col("_owner"))
        joined_df = df.join(
            lookup_df, (F.col(SLICE) == F.col("_home")) & key_matches, "left"
        )
        return joined_df.drop("_home", "_owner")

    @property
    def _key(self) -> Column:
        """The key columns as a single non-null value, for null-safe matching."""
        if self.keys:
            return F.struct(*self.keys)
        # Use a zero that Spark cannot constant-fold, so the split point join stays a hash join.
        return F.pmod(F.xxhash64(*self.order), F.lit(1))

    def _find_cuts(self, df: DataFrame, slices_per_task: int) -> pa.Table | None:
        """Collect the heavy keys and up to ``MAX_SPLIT_POINTS`` split points in total.

        Collecting keeps them stable across stages and retries. The sample is sized from source
        metadata and then used to estimate the actual row count. The data is resampled at a higher
        fraction only if filters have left far fewer rows.
        """
        spark = df.sparkSession
        min_heavy_rows = int(
            spark.conf.get(MIN_HEAVY_ROWS_SETTING, str(DEFAULT_MIN_HEAVY_ROWS))
        )
        sort_keys_df = df.select(
            self._key.alias("_owner"), F.struct(*self.order).alias("place")
        )
        row_count = estimate_source_row_count(df)
        fraction = 0.0
        with ExitStack() as cleanup:
            while row_count > min_heavy_rows:
                heavy_threshold = max(
                    min_heavy_rows, row_count // get_shuffle_partitions(spark)
                )
                slice_size = max(
                    heavy_threshold // slices_per_task,
                    row_count // MAX_SPLIT_POINTS + 1,
                )
                stride = min(_SAMPLES_PER_SLICE, slice_size)
                if fraction < stride / slice_size:
                    fraction = min(_SPARE_SAMPLES * stride / slice_size, 1.0)
                    sample = sort_keys_df.sample(fraction, seed=0).persist()
                    cleanup.callback(sample.unpersist)
                    row_count = round((sample.count() + 1) / fraction) - 1
                    continue
                splits = self._sample_cuts(
                    sample.sample(stride / slice_size / fraction, seed=2**32), stride
                )
                return splits.where(
                    F.col("_cut_count") >= max(2, heavy_threshold // slice_size)
                ).toArrow()
        return None

    def _sample_cuts(self, sample: DataFrame, stride: int) -> DataFrame:
        """Return one row per key that fills a slice, with its sorted split points in ``_cuts``."""
        key_window = Window.partitionBy("_owner").orderBy("place")
        return (
            sample.withColumn("is_cut", F.row_number().over(key_window) % stride == 0)
            .where("is_cut")
            .withColumn(
                "repeats", F.lag("place").over(key_window).eqNullSafe(F.col("place"))
            )
            .limit(MAX_SPLIT_POINTS)
            .groupBy("_owner")
            .agg(
                F.sort_array(F.collect_list("place")).alias("_cuts"),
                F.count("*").alias("_cut_count"),
                F.bool_or("repeats").alias("_has_tie"),
                _light_key_slice_id(F.col("_owner")).alias("_home"),
            )
        )

    def _carry(
        self, df: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Aggregate the slices preceding each heavy slice, in at most 2 * MAX_SPLIT_POINTS rows."""
        totals = (
            df.where(is_heavy_key())
            .groupBy(SLICE, *self.keys)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        preceding_slices = cumulative_window(
            Window.partitionBy(*self.keys).orderBy(SLICE), inclusive=False
        )
        carry_cols = (
            agg.aggregate(name).over(preceding_slices).alias(name)
            for name, agg in aggregates.items()
        )
        return materialize(totals.select(SLICE, F.struct(*carry_cols).alias("_carry")))


def _light_key_slice_id(key: Column) -> Column:
    return F.bitwise_not(F.shiftrightunsigned(F.xxhash64(key), 1))


def slice_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slices_per_task: int = _SLICES_PER_TASK,
) -> tuple[SlicePlan, DataFrame]:
    """Build a slice plan and label the rows. Ties larger than a slice are broken arbitrarily."""
    slices = SlicePlan.plan(df, keys, order, slices_per_task)
    if slices.has_long_tie:
        df = materialize(df.withColumn(_ROW_NUMBER, F.monotonically_increasing_id()))
        slices = SlicePlan.plan(df, keys, [*order, _ROW_NUMBER], slices_per_task)
    return slices, slices.label(df)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *steps: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates per key in ascending order. A step may use earlier steps' columns."""
    slices, labelled_df = slice_rows(df, keys, order)
    return slices.scan(labelled_df, *steps).drop(*LABEL_COLUMNS)
