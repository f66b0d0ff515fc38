"""Binary search in an array column, inside Spark's generated code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERTION_POINT = "_passed"


def binary_search(
    df: DataFrame, ascending: Column, max_size: int, value: Column, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns and ``INSERTION_POINT``, the number of elements <= ``value``.

    ``max_size`` is an upper bound on the array length. A null array or value gives 0.
    """
    position = F.col(INSERTION_POINT)
    df = df.withColumns({INSERTION_POINT: F.lit(0), "_sought": value})
    for power in reversed(range(max_size.bit_length())):
        step = 1 << power
        can_advance = F.get(ascending, position + (step - 1)) <= F.col("_sought")
        df = df.withColumn(
            INSERTION_POINT, position + F.when(can_advance, step).otherwise(0)
        )
    # The explode blocks predicate pushdown, which would double a filter's size at every step.
    return df.select(*keep, F.explode(F.array(position)).alias(INSERTION_POINT))
