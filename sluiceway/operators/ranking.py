"""Top-N rows per group without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.sources.scratch import materialize


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], metric_col: str, tiebreak_col: str, places: int
) -> DataFrame:
    """Return each group's top ``places`` rows by ``metric_col``, with ``place`` and ``group_total``.

    Keys must not be null. The total is a separate aggregate because Spark applies a limit on the
    rank before the shuffle only if the window computes nothing but the rank.
    """
    df = materialize(df)
    rank_window = Window.partitionBy(*keys).orderBy(F.desc(metric_col), tiebreak_col)
    totals = df.groupBy(*keys).agg(F.sum(metric_col).alias("group_total"))
    ranked_df = df.withColumn("place", F.row_number().over(rank_window))
    return ranked_df.where(F.col("place") <= places).join(totals, list(keys))
