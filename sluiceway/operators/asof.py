"""As-of joins against a shared timeline of timestamps (marks), such as service restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.operators.search import INSERTION_POINT, binary_search
from sluiceway.operators.slices import running_max, running_min, with_running_aggregates
from sluiceway.sources.scratch import materialize

MAX_INLINE_MARKS = 4096


def with_enclosing_marks(
    df: DataFrame,
    time_column: str,
    marks: DataFrame,
    max_inline: int = MAX_INLINE_MARKS,
) -> DataFrame:
    """Add ``previous_mark`` (latest at or before ``time_column``) and ``next_mark`` (first after).

    ``marks`` must have one integer column. Either result is null if no such mark exists. Up to
    ``max_inline`` marks use a shuffle-free binary search; larger sets are merged with ``df``.
    """
    marks = marks.toDF("mark").dropna()
    collected_marks = [row.mark for row in marks.limit(max_inline + 1).collect()]
    if len(collected_marks) <= max_inline:
        return _search_marks(df, time_column, sorted(set(collected_marks)))
    return _merge_marks(df, time_column, marks.distinct())


def _search_marks(df: DataFrame, time_column: str, marks: list[int]) -> DataFrame:
    sorted_marks = F.lit(marks).cast("array<bigint>")
    return binary_search(
        df, sorted_marks, len(marks), F.col(time_column), keep=df.columns
    ).select(
        *df.columns,
        F.get(sorted_marks, F.col(INSERTION_POINT) - 1).alias("previous_mark"),
        F.get(sorted_marks, F.col(INSERTION_POINT)).alias("next_mark"),
    )


def _merge_marks(df: DataFrame, time_column: str, marks: DataFrame) -> DataFrame:
    mark = F.col("mark")
    marks_with_next = with_running_aggregates(
        marks.withColumn("backwards", -mark),
        [],
        ["backwards"],
        {"following": running_min(mark, inclusive=False)},
    )
    intervals = materialize(
        marks_with_next.select(
            mark.alias(time_column), F.struct(mark, "following").alias("_opens")
        )
    )
    merged = intervals.unionByName(df, allowMissingColumns=True).withColumn(
        "_is_row", F.col("_opens").isNull()
    )
    forward_filled = with_running_aggregates(
        merged, [], [time_column, "_is_row"], {"_span": running_max(F.col("_opens"))}
    )
    first_mark = intervals.agg(F.min(time_column)).scalar()
    interval = F.col("_span")
    return materialize(
        forward_filled.where("_is_row").select(
            *df.columns,
            interval["mark"].alias("previous_mark"),
            F.when(interval.isNull(), first_mark)
            .otherwise(interval["following"])
            .alias("next_mark"),
        )
    )
