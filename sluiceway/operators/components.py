"""Connected components in a number of iterations logarithmic in path length.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). Each step is an aggregation and a join, so the neighbours of a
high-degree node are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.operators.joins import join_lookup
from sluiceway.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    ``input_edges`` must have two non-null columns. Root nodes get no output row of their own.
    """
    edges = materialize(
        _canonical_edges(input_edges, *map(F.col, input_edges.columns)).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))).distinct())
    return edges.toDF("node", "root")


def _canonical_edges(df: DataFrame, node: Column, other: Column) -> DataFrame:
    high = F.greatest(node, other).alias("high")
    low = F.least(node, other).alias("low")
    return df.where(node != other).select(high, low)


def _with_min_neighbour(edges: DataFrame, of: str, other: str) -> DataFrame:
    """Add ``least``, the minimum of the smaller neighbours of each edge's ``of`` endpoint."""
    min_neighbours = edges.groupBy(F.col("high").alias(of)).agg(
        F.min("low").alias("least")
    )
    return join_lookup(edges, min_neighbours, [of], spread_by=other)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = _with_min_neighbour(edges, of="low", other="high")
    return _canonical_edges(joined, F.col("high"), F.coalesce("least", "low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    joined = _with_min_neighbour(edges, of="high", other="low")
    source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return _canonical_edges(joined, source_node, F.col("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.where("is_high = 1 AND n > 1").isEmpty()
