"""Approximate maximum inner product search using LSH collision counting.

This follows Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor
Search" (2015). An extra coordinate maps all vectors onto a sphere, where maximizing the inner
product is equivalent to minimizing distance. The index holds one sorted array per random
projection. A query defines a window around its projection in each array, and vectors that fall in
enough windows are scored exactly. The windows are widened (virtual rehashing) until they cover the
distance to the farthest neighbour in the result. Each sorted array is stored as prefix bitmaps, so
a window is the difference of two bitmaps, and collisions are counted for 64 vectors per machine
word.

Vectors and queries are both hash-partitioned into blocks of bounded size. Each task searches a
tile: one block of vectors paired with one block of queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.llm.batches import column
from sluiceway.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from sluiceway.session import get_shuffle_partitions

NUM_PROJECTIONS = 256
# Number of equal-sized steps per sorted array. Windows are rounded outwards to step boundaries.
STEPS = 128
# Half-width of a query's window, as a multiple of the search radius.
HALF_WIDTH = 1.2
RADIUS_GROWTH_FACTOR = 2.0
# Number of vectors sampled per block to estimate the initial radius. Affects speed, not recall.
RADIUS_SAMPLE_SIZE = 16

_MIN_RADIUS = 1 / 64
_QUERY_BATCH_SIZE = 8


def collision_threshold(num_stddevs: float = 2.0) -> int:
    """Return the collision count that a vector exactly at the radius reaches 98% of the time."""
    collision_prob = math.erf(HALF_WIDTH / math.sqrt(2))
    stddev = math.sqrt(NUM_PROJECTIONS * collision_prob * (1 - collision_prob))
    return math.floor(NUM_PROJECTIONS * collision_prob - num_stddevs * stddev)


def threshold_bitmaps(bitmaps: np.ndarray, min_count: int) -> np.ndarray:
    """Return the bits that are set in at least ``min_count`` of the bitmaps.

    The number of bitmaps must be a power of two. The two halves are repeatedly summed with a
    bit-sliced adder, which keeps one bit plane per binary digit of the counts.
    """
    bit_planes = [bitmaps]
    while half := len(bit_planes[0]) // 2:
        carry = bit_planes[0][:half] & bit_planes[0][half:]
        sums = [bit_planes[0][:half] ^ bit_planes[0][half:]]
        for plane in bit_planes[1:]:
            partial_sum = plane[:half] ^ plane[half:]
            sums.append(partial_sum ^ carry)
            carry = plane[:half] & plane[half:] | partial_sum & carry
        bit_planes = [*sums, carry]
    mask = ~np.zeros_like(bitmaps[0])
    for bit_index, (plane,) in enumerate(bit_planes):
        mask = mask & plane if min_count >> bit_index & 1 else mask | plane
    return mask


def _build_prefix_bitmaps(order: np.ndarray, step_size: int) -> np.ndarray:
    """Build a bitmap of the vectors before each multiple of ``step_size`` in each sorted array."""
    num_projections, num_vectors = order.shape
    bitmaps = np.zeros((num_projections, STEPS + 1, -(-num_vectors // 64)), "<u8")
    steps = np.arange(num_vectors) // step_size + 1
    for prefixes, rows in zip(bitmaps, order, strict=True):
        np.add.at(
            prefixes.ravel(),
            steps * prefixes.shape[1] + rows // 64,
            1 << (rows % 64).view(np.uint64),
        )
    return np.bitwise_or.accumulate(bitmaps, axis=1, out=bitmaps)


class CollisionIndex:
    """An LSH index for top-``k`` search over one block of vectors of the same dimension.

    Duplicate vectors are indexed once, keeping only the smallest ids that could appear in a result.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, seed: int) -> None:
        self._k = k
        self._vectors, vector_indices = np.unique(vectors, axis=0, return_inverse=True)
        vector_indices, ids = np.unique(
            np.stack([vector_indices, ids], axis=1), axis=0
        ).T
        id_counts = np.bincount(vector_indices)
        capped_counts = np.minimum(id_counts, k + 1)
        self._ids = RaggedArray(
            ids[concat_ranges(lengths_to_offsets(id_counts)[:-1], capped_counts)],
            lengths_to_offsets(capped_counts),
        )

        norms = np.linalg.norm(self._vectors, axis=1)
        self._scale = norms.max()
        extra_coordinate = np.sqrt(1 - (norms / self._scale) ** 2)
        unit_vectors = np.column_stack([self._vectors / self._scale, extra_coordinate])
        self._axes = np.random.default_rng(seed).normal(
            size=(NUM_PROJECTIONS, unit_vectors.shape[1])
        )
        projected = self._axes @ unit_vectors.T
        order = np.argsort(projected, axis=1)
        step_size = -(-len(norms) // STEPS)
        self._prefixes = _build_prefix_bitmaps(order, step_size)
        # Shift each array's step boundaries into a disjoint range so one binary search covers all.
        self._reach = np.linalg.norm(self._axes, axis=1).max() + 1
        self._shifts = 2 * self._reach * np.arange(NUM_PROJECTIONS)[:, None]
        self._step_values = (
            np.take_along_axis(projected, order[:, ::step_size], 1) + self._shifts
        )
        sample = self._vectors[:: len(norms) // RADIUS_SAMPLE_SIZE + 1]
        radii = [self._radius(self._vectors @ vector, vector) for vector in sample]
        self._first_radius = min(max(np.median(radii), _MIN_RADIUS), 2.0)

    def search(
        self, ids: np.ndarray, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield query ids, neighbour ids and scores for a small batch, excluding self-matches."""
        scores = np.full((len(queries), len(self._vectors)), np.nan)
        radii = dict.fromkeys(range(len(queries)), self._first_radius)
        while radii:
            candidate_masks = self.candidates(
                queries[list(radii)], np.array(list(radii.values()))
            )
            for (row, radius), is_candidate in zip(
                list(radii.items()), candidate_masks, strict=True
            ):
                query, query_scores = queries[row], scores[row]
                new_candidates = np.flatnonzero(is_candidate & np.isnan(query_scores))
                query_scores[new_candidates] = (
                    self._vectors.take(new_candidates, axis=0) @ query
                )
                scored_rows = np.flatnonzero(~np.isnan(query_scores))
                required_radius = self._radius(query_scores[scored_rows], query)
                radii[row] = min(required_radius, RADIUS_GROWTH_FACTOR * radius)
                if required_radius <= radius or len(scored_rows) == len(query_scores):
                    del radii[row]
                    yield self._best(
                        scored_rows, query_scores[scored_rows], ids[row], query
                    )

    def candidates(self, queries: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a mask per query of the distinct vectors that meet the collision threshold."""
        centres = self._axes[:, :-1] @ queries.T / np.linalg.norm(queries, axis=1)
        projection_ids = np.arange(NUM_PROJECTIONS)[:, None]

        def count_boundaries_below(edges: np.ndarray) -> np.ndarray:
            shifted = edges.clip(-self._reach, self._reach) + self._shifts
            flat_indices = np.searchsorted(self._step_values.ravel(), shifted)
            return flat_indices - self._step_values.shape[1] * projection_ids

        start = np.maximum(count_boundaries_below(centres - HALF_WIDTH * radii) - 1, 0)
        end = count_boundaries_below(centres + HALF_WIDTH * radii)
        windows = (
            self._prefixes[projection_ids, end] ^ self._prefixes[projection_ids, start]
        )
        bits = threshold_bitmaps(windows, collision_threshold()).view(np.uint8)
        return np.unpackbits(
            bits, axis=1, count=len(self._vectors), bitorder="little"
        ).view(bool)

    def _radius(self, scores: np.ndarray, query: np.ndarray) -> float:
        """Return the radius on the sphere that covers the top ``k + 1`` scored vectors."""
        if len(scores) <= self._k:
            return math.inf
        cutoff_score = np.partition(scores, -self._k - 1)[-self._k - 1]
        return math.sqrt(
            max(2 - 2 * cutoff_score / self._scale / np.linalg.norm(query), 0)
        )

    def _best(
        self, rows: np.ndarray, scores: np.ndarray, query_id: int, query: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        meets_cutoff = scores >= np.sort(scores)[-self._k - 1 :][0]
        rows = rows[meets_cutoff]
        scores = scores[meets_cutoff]
        rows = rows[
            np.lexsort((self._ids.values[self._ids.offsets[rows]], -scores))[
                : self._k + 1
            ]
        ]
        # Sum left to right so that identical vectors get exactly the same score in every block.
        exact_scores = np.cumsum(self._vectors[rows] * query, axis=1)[:, -1]
        candidate_ids = self._ids.take(rows)
        is_not_self = candidate_ids.values != query_id
        ids = candidate_ids.values[is_not_self]
        scores = exact_scores[candidate_ids.owners][is_not_self]
        top_k = np.lexsort((ids, -scores))[: self._k]
        return np.full(len(top_k), query_id), ids[top_k], scores[top_k]


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    embedding: str = "embedding",
    block_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and the embedding column. The score is the exact inner product in
    double precision, with ties broken by the smaller id. Self-matches are excluded, and all other
    vectors are returned if there are fewer than ``k``. Rows with a null id are ignored, as are
    vectors that are null, empty, all zeros or contain a null or non-finite value. Only vectors of
    the same dimension are compared. If ids are duplicated, each pair of ids appears once, with its
    highest score.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("a search needs at least one neighbour and one row per block")
    num_vector_blocks, num_query_blocks = (
        df.count() // block_rows + 1 for df in (vectors, queries)
    )
    replicated = (
        _filter_valid_vectors(vectors, embedding)
        .withColumns(
            {
                "is_query": F.lit(False),
                "vector_block": _hash_block_id(num_vector_blocks),
            }
        )
        .withColumn("query_block", _explode_block_ids(num_query_blocks))
    ).unionByName(
        _filter_valid_vectors(queries, embedding)
        .withColumns(
            {"is_query": F.lit(True), "query_block": _hash_block_id(num_query_blocks)}
        )
        .withColumn("vector_block", _explode_block_ids(num_vector_blocks))
    )
    tile_keys = ["vector_block", "query_block", "length"]
    # Tiles are compute-heavy for their size, so AQE must not coalesce the partitions.
    tiles = replicated.repartition(
        get_shuffle_partitions(vectors.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
    candidates = tiles.applyInArrow(
        lambda table: _search_tile(table, k, seed),
        "query_id BIGINT, vec_id BIGINT, score DOUBLE",
    )
    pairs = candidates.repartition("query_id").groupBy("query_id", "vec_id")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = pairs.agg(F.max("score").alias("score")).withColumn("rank", rank)
    return ranked.where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(df: DataFrame, embedding: str) -> DataFrame:
    vector = column(embedding)
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return df.where(is_valid).select(
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
        F.size(vector).alias("length"),
    )


def _hash_block_id(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), num_blocks).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _search_tile(tile: pa.Table, k: int, seed: int) -> pa.Table:
    ids = tile["vec_id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    flat_values = tile["vector"].combine_chunks().flatten().to_numpy()
    vectors = flat_values.astype(np.float64).reshape(len(ids), -1)
    results = [(ids[:0], ids[:0], np.empty(0))]
    if is_query.any() and not is_query.all():
        index = CollisionIndex(ids[~is_query], vectors[~is_query], k, seed)
        query_rows = np.flatnonzero(is_query)
        for batch_rows in np.array_split(
            query_rows, -(-len(query_rows) // _QUERY_BATCH_SIZE)
        ):
            results += index.search(ids[batch_rows], vectors[batch_rows])
    columns = [np.concatenate(parts) for parts in zip(*results, strict=True)]
    return pa.table(columns, ["query_id", "vec_id", "score"])
