"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Sketch each text and deduplicate identical shingle sets, keeping the smallest id.
2. Split the sketch registers into LSH bands. A bucket's smallest id is its pivot, and all buckets
   with the same pivot form a neighbourhood, so documents that share a band share a neighbourhood.
3. Pack neighbourhoods into tiles of a few megabytes, splitting large ones across several tiles.
   Within a tile, link documents that share a band if they pass the joint Jaccard estimate and then
   an exact check. Already connected pairs are skipped, so a tile emits fewer links than documents.
4. In a split neighbourhood, most documents are now connected. Compare the rest with all its
   members, tile by tile, so splitting loses no links. If many remain, for example because of a
   common passage, first count shared shingles to prune those that cannot meet the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.llm.batches import column, map_texts, sanitize_text
from sluiceway.llm.hashing import SPACED_WORDS, mix64, hash_ngrams, hash_tokens
from sluiceway.llm.layout import ShardPlan
from sluiceway.llm.ragged import RaggedArray
from sluiceway.llm.setsketch import (
    band_keys,
    band_width,
    estimate_jaccard,
    estimate_lower_bound,
    compute_sketches,
)
from sluiceway.operators.components import connected_components
from sluiceway.operators.joins import MAX_NARROW_ROWS, broadcast_if_small
from sluiceway.session import get_shuffle_partitions
from sluiceway.sources.scratch import materialize, materialize_result

# Minimum weight of a text in bytes, which bounds the number of documents per tile.
_MIN_WEIGHT = 1024

Numbers = TypeVar("Numbers", np.ndarray, Column)


@dataclass(frozen=True)
class SimilarityConfig:
    """The minimum Jaccard similarity (``threshold``) and shingle size (``words``) for linking texts."""

    threshold: float = 0.8
    words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.words < 1:
            raise ValueError(
                "similarity needs a threshold in (0, 1] and at least one word"
            )

    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Return each text's shingle hashes, after lowercasing A-Z and splitting on ASCII whitespace."""
        token_hashes = hash_tokens(pc.ascii_lower(texts), SPACED_WORDS)
        return hash_ngrams(token_hashes, self.words, keep_short=True).distinct()

    def is_reached(self, overlap: Numbers, size_sum: Numbers) -> Numbers:
        """Check the Jaccard threshold with integer arithmetic. ``size_sum`` is ``|A| + |B|``."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        return denominator * overlap >= numerator * (size_sum - overlap)


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text_col: str = "text",
    tile_bytes: int = 1 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is the one
    kept. A text shorter than the shingle size has one shingle. A null or blank text has none and is
    never linked. A row with a null id is never linked either, and is kept with a null component.
    Duplicate rows get identical results.
    """
    texts_df = docs.select(
        F.col("doc_id").cast("long"), sanitize_text(text_col).alias("text")
    )
    return materialize_result(
        docs.sparkSession, lambda: _compute_groups(texts_df, similarity, tile_bytes)
    )


def _compute_groups(
    texts_df: DataFrame, similarity: SimilarityConfig, tile_bytes: int
) -> DataFrame:
    sketches_df = materialize(_sketch_texts(texts_df, similarity))
    representative = F.min(F.struct("doc_id", "weight", "bands")).alias("first")
    valid_df = sketches_df.where(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    distinct_df = materialize(
        valid_df.groupBy("digest").agg(representative).select("digest", "first.*")
    )

    members_df = materialize(_build_neighbourhoods(distinct_df))
    shard_plan = ShardPlan.plan(
        members_df, "pivot", F.col("weight"), tile_bytes, min_members=2
    )
    roots_df = connected_components(
        _find_links(_assign_initial_tiles(members_df, shard_plan), texts_df, similarity)
    )
    groups_df = _resolve_roots(
        distinct_df.select("digest", F.col("doc_id").alias("group")), roots_df
    )
    if not shard_plan.cut_groups().isEmpty():
        split_df = members_df.join(broadcast_if_small(shard_plan.cut_groups()), "pivot")
        unresolved_df = _find_unresolved_members(
            _resolve_roots(split_df.withColumn("group", F.col("doc_id")), roots_df),
            tile_bytes,
        )
        if not (oversized_df := unresolved_df.where("blocks > 1")).isEmpty():
            pruned_df = oversized_df.join(
                _filter_link_candidates(oversized_df, texts_df, similarity),
                "doc_id",
                "left_semi",
            )
            unresolved_df = _find_unresolved_members(
                unresolved_df.where("blocks = 1").unionByName(pruned_df), tile_bytes
            )
        extra_links_df = _find_links(
            _assign_remaining_tiles(unresolved_df), texts_df, similarity
        )
        groups_df = _resolve_roots(groups_df, connected_components(extra_links_df))

    doc_id = F.col("doc_id")
    component_id = F.when(doc_id.isNotNull(), F.coalesce("group", doc_id))
    return sketches_df.join(groups_df, "digest", "left").select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(doc_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups`, with all columns unchanged.

    Among rows with the same id, the one whose text sorts first is kept. All null-id rows are kept.
    """
    kept_ids_df = (
        find_near_duplicate_groups(docs, similarity, text_col)
        .where("kept")
        .select("doc_id")
    )
    row_struct = F.struct(*map(column, docs.columns)).alias("row")
    filtered_df = docs.select("doc_id", row_struct).join(
        kept_ids_df, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.col("row")[text_col])
    )
    deduplicated_df = (
        filtered_df.withColumn("place", row_number).where("place = 1").select("row.*")
    )
    return deduplicated_df.union(docs.where(F.col("doc_id").isNull()))


def _sketch_texts(texts_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    registers_per_band = band_width(similarity.threshold)

    def sketch_batch(batch: pa.Array) -> list:
        shingles = similarity.shingles(batch)
        hash_sums = [
            shingles.reduce(np.add, values)
            for values in (shingles.values, mix64(shingles.values))
        ]
        digests = [pair.tobytes() for pair in np.stack(hash_sums, axis=1)]
        weights = np.maximum(pc.binary_length(batch).to_numpy(), _MIN_WEIGHT)
        return [
            shingles.lengths,
            digests,
            weights,
            list(band_keys(compute_sketches(shingles), registers_per_band)),
        ]

    schema = "n_shingles BIGINT, digest BINARY, weight BIGINT, bands ARRAY<BIGINT>"
    return map_texts(texts_df, ["text"], ["doc_id"], schema, sketch_batch)


def _build_neighbourhoods(distinct_df: DataFrame) -> DataFrame:
    """Return each ``pivot`` with the ``doc_id`` and ``weight`` of its members, including itself."""
    bands_df = distinct_df.select("doc_id", "weight", F.explode("bands").alias("band"))
    buckets_df = bands_df.groupBy("band").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("n")
    )
    # Materialize the buckets so that AQE can split the join on a skewed bucket.
    shared_buckets_df = materialize(buckets_df.where("n > 1").drop("n"))
    return (
        bands_df.join(broadcast_if_small(shared_buckets_df), "band")
        .drop("band")
        .distinct()
    )


def _resolve_roots(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Replace each ``group`` with the root of its connected component, if it has one."""
    joined_df = df.join(roots_df, F.col("group") == F.col("node"), "left")
    return joined_df.withColumn("group", F.coalesce("root", "group")).select(df.columns)


def _with_texts(df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Join the distinct rows to their texts, broadcasting a small input to avoid shuffling text."""
    return texts_df.join(
        broadcast_if_small(materialize(df.distinct()), MAX_NARROW_ROWS), "doc_id"
    )


def _assign_initial_tiles(members_df: DataFrame, shard_plan: ShardPlan) -> DataFrame:
    """Assign each member to one tile of its neighbourhood, and replicate the pivot to all of them."""
    doc_id = F.col("doc_id")
    member_tile = F.array(shard_plan.of_member(doc_id))
    tiles = F.when(doc_id == F.col("pivot"), shard_plan.of_group()).otherwise(
        member_tile
    )
    return shard_plan.with_spread(members_df).select(
        doc_id,
        F.explode(tiles).alias("tile"),
        doc_id.alias("group"),
        F.lit(True).alias("probes"),
    )


def _find_unresolved_members(members_df: DataFrame, tile_bytes: int) -> DataFrame:
    """Return the members of neighbourhoods that contain more than one group.

    ``main`` is the largest group. ``blocks`` is the number of tiles needed for the other groups,
    and ``spread`` is the number needed for all members.
    """
    members_df = materialize(members_df.select("pivot", "doc_id", "group", "weight"))
    total_weight = F.sum("weight")
    groups_df = members_df.groupBy("pivot", "group").agg(
        total_weight.alias("weight"), F.count("*").alias("n")
    )
    largest_group = F.max(F.struct("weight", "n", "group"))
    num_probe_tiles = F.ceil((total_weight - largest_group["weight"]) / tile_bytes)
    tile_plans_df = groups_df.groupBy("pivot").agg(
        largest_group["group"].alias("main"),
        F.least(num_probe_tiles, F.sum("n") - largest_group["n"]).alias("blocks"),
        F.least(F.ceil(total_weight / tile_bytes), F.sum("n")).alias("spread"),
    )
    return members_df.join(
        broadcast_if_small(materialize(tile_plans_df.where("blocks > 0"))), "pivot"
    )


def _filter_link_candidates(
    members_df: DataFrame, texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ids of members that share enough shingles with other groups to possibly link."""

    def shingle_batch(batch: pa.Array) -> list[pa.Array]:
        shingles = similarity.shingles(batch)
        return [
            pa.ListArray.from_arrays(shingles.offsets, shingles.values.view(np.int64))
        ]

    ids_df = members_df.select("doc_id", "group")
    shingles_df = map_texts(
        _with_texts(ids_df, texts_df),
        ["text"],
        ids_df.columns,
        "set ARRAY<BIGINT>",
        shingle_batch,
    )
    exploded_df = shingles_df.select(
        *ids_df.columns, F.size("set").alias("size"), F.explode("set").alias("shingle")
    )
    flagged_df = exploded_df.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("several")
    )
    shared_df = broadcast_if_small(
        materialize(flagged_df.where("several").select("shingle"))
    )
    counts_df = exploded_df.join(shared_df, "shingle").groupBy("doc_id", "size").count()
    shared_count = F.col("count")
    return counts_df.where(
        similarity.is_reached(shared_count, F.col("size") + shared_count)
    ).select("doc_id")


def _assign_remaining_tiles(unresolved_df: DataFrame) -> DataFrame:
    """Assign tiles that pair members outside the main group with every block of their neighbourhood."""

    def assign_tiles(
        df: DataFrame, left_block: Column, right_block: Column, is_probe: bool
    ) -> DataFrame:
        blocks_df = df.select("*", left_block.alias("left"), right_block.alias("right"))
        tile = F.xxhash64("pivot", "left", "right")
        return blocks_df.select(
            "doc_id", tile.alias("tile"), "group", F.lit(is_probe).alias("probes")
        )

    def hash_to_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), count_col)

    def explode_blocks(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    probes_df = assign_tiles(
        unresolved_df.where("group != main"),
        hash_to_block("blocks"),
        explode_blocks("spread"),
        True,
    )
    return probes_df.union(
        assign_tiles(
            unresolved_df, explode_blocks("blocks"), hash_to_block("spread"), False
        )
    )


def _find_links(
    assignments_df: DataFrame, texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Join texts to their tile assignments and return the pairs of groups linked within each tile."""
    joined_df = _with_texts(assignments_df, texts_df)

    def find_tile_links(tile: pa.Table) -> pa.Table:
        pairs = np.array(list(link_tile(tile, similarity)), np.int64).reshape(-1, 2)
        return pa.table({"one": pairs[:, 0], "other": pairs[:, 1]})

    # Near-duplicates compress so well that AQE would otherwise coalesce many tiles into one task.
    tiles = joined_df.repartition(
        get_shuffle_partitions(texts_df.sparkSession), "tile"
    ).groupBy("tile")
    return tiles.applyInArrow(find_tile_links, "one BIGINT, other BIGINT")


def link_tile(
    tile: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Merge each probe row's ``group`` with those of similar rows and return (old, new) group pairs."""
    shingles = similarity.shingles(tile["text"].combine_chunks())
    sizes = shingles.lengths
    registers = compute_sketches(shingles)
    bands = band_keys(registers, band_width(similarity.threshold))
    # Only shingles that occur at least twice in the tile can contribute to an overlap.
    _, shingle_ids, counts = np.unique(
        shingles.values, return_inverse=True, return_counts=True
    )
    shared_shingles = RaggedArray(shingle_ids, shingles.offsets).where(
        counts[shingle_ids] > 1
    )
    max_overlaps = shared_shingles.lengths
    is_active = (sizes > 0) & similarity.is_reached(max_overlaps, sizes + max_overlaps)
    in_probe = np.zeros(len(counts), bool)
    initial_groups = tile["group"].to_numpy()
    groups = initial_groups.copy()

    for row in np.flatnonzero(is_active & tile["probes"].to_numpy()):
        is_active[row] = False
        could_link = similarity.is_reached(
            np.minimum(max_overlaps, max_overlaps[row]), sizes + sizes[row]
        )
        candidates = np.flatnonzero(is_active & could_link & (groups != groups[row]))
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        if not len(candidates):
            continue
        estimates = estimate_jaccard(
            registers[row], sizes[row], registers[candidates], sizes[candidates]
        )
        candidates = candidates[estimates >= estimate_lower_bound(similarity.threshold)]
        candidate_shingles = shared_shingles.take(candidates)
        in_probe[shared_shingles[row]] = True
        overlaps = candidate_shingles.reduce(
            np.add, in_probe[candidate_shingles.values]
        )
        in_probe[shared_shingles[row]] = False
        matches = candidates[
            similarity.is_reached(overlaps, sizes[candidates] + sizes[row])
        ]
        groups_to_merge = groups[np.append(matches, row)]
        groups[np.isin(groups, groups_to_merge)] = groups_to_merge.min()

    changed = initial_groups != groups
    return zip(initial_groups[changed].tolist(), groups[changed].tolist(), strict=True)
