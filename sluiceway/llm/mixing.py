"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated, repeated as needed to reach its target, and
split into blocks with a fixed word count. The mix has one slot per block. Slot ``i`` maps to the
``i``-th point of the golden-ratio sequence, which falls in one source's interval of the cumulative
weights; a source's blocks fill its slots in order. The points lie on a grid with one point per
slot, so every source gets exactly one slot per block, and any contiguous range of the mix
approximates the target proportions.

Sources are stored in a DataFrame, so their number can scale to that of the domains in a web crawl.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.llm.batches import column
from sluiceway.llm.layout import RANGE_ID, get_num_ranges, with_prefix_sum
from sluiceway.operators.joins import join_lookup
from sluiceway.session import get_shuffle_partitions
from sluiceway.sources.scratch import materialize, materialize_result

# Maps a source's name and zero-based index (in code point order, nulls last) to its weight.
WeightFunction = Callable[[Column, Column], Column]

# A large source's grid points are distributed across tasks in chunks of this size.
_RUN_POINTS = 1 << 16


def cyclic_weights(*weights: float) -> WeightFunction:
    """Return a weight function that assigns the given weights to sources round-robin."""
    return lambda _name, index: F.lit(list(weights))[(index % len(weights)).cast("int")]


def _word_count() -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for a null text."""
    num_words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(num_words, F.lit(0)).cast("long").alias("size")


def allocate_with_caps(
    df: DataFrame, total: float, weight: Column, cap: Column
) -> Column:
    """Allocate ``total`` across rows by weight, redistributing any excess to rows below their cap.

    Each iteration runs one aggregation, until no additional row reaches its cap. Null and negative
    weights are treated as 0.
    """
    weight = F.greatest(weight.cast("double"), F.lit(0.0))
    allocation, prev_num_capped = F.lit(0.0), -1
    while True:
        is_capped = allocation >= cap
        num_capped, capped_total, uncapped_weight = df.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return F.least(allocation, cap)
        allocation = (total - (capped_total or 0)) * weight / uncapped_weight
        prev_num_capped = num_capped


def golden_ratio_step(num_slots: int) -> int:
    """Return a step near ``num_slots`` divided by the golden ratio that visits each point once.

    The sum of the continued fraction terms of ``step / num_slots`` bounds the sequence's discrepancy.
    """

    def discrepancy_bound(step: int) -> float:
        total, dividend = 0, num_slots
        while step:
            total, dividend, step = total + dividend // step, step, dividend % step
        return total if dividend == 1 else math.inf

    ideal_step = round(num_slots * (math.sqrt(5) - 1) / 2)
    candidates = range(max(ideal_step - 64, 1), ideal_step + 65)
    return min(
        candidates, key=lambda step: (discrepancy_bound(step), abs(step - ideal_step))
    )


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources. Building it shuffles only ids and sizes, never text.

    ``documents`` has each input row's ``doc_id``, ``size``, source statistics and ``start`` word
    offset within its source. In ``sources``, ``quota`` is the target rounded to whole words, and
    each source is assigned ``blocks`` consecutive grid points starting at ``first_point``.
    """

    documents: DataFrame
    sources: DataFrame
    block_words: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weight_fn: WeightFunction,
        fraction: float = 1.0,
        max_epochs: int = 3,
        block_words: int = 2048,
        seed: int = 0,
    ) -> MixPlan:
        """Plan a mix of ``fraction`` times the total word count, capped at ``max_epochs`` per source.

        Reads ``doc_id``, ``text`` and ``source``. Each row is a document, even if it is a duplicate
        or has a null id. A null source is treated as a regular source. A null or blank text has
        size 0 and is never sampled. Documents are shuffled by a seeded hash of their id and size,
        so the order is deterministic.
        """
        if fraction < 0 or max_epochs < 1 or block_words < 1:
            raise ValueError(
                "a mix needs a share of at least 0, an epoch and a block size"
            )
        spark = docs.sparkSession
        doc_sizes_df = materialize(docs.select("doc_id", "source", _word_count()))
        sources_df = materialize_result(
            spark,
            lambda: _with_targets(
                _index_sources(doc_sizes_df),
                weight_fn,
                fraction,
                max_epochs,
                block_words,
            ),
        )
        sort_key = F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(seed)), 2)
        source_stats_df = sources_df.drop("blocks", "first_point")
        joined_df = join_lookup(
            doc_sizes_df.withColumn("draw", sort_key),
            source_stats_df,
            ["source"],
            spread_by="draw",
        )
        bucketed_df = joined_df.withColumn(
            RANGE_ID, _int_div(F.col("draw"), 2**62 // get_num_ranges(spark))
        )
        order_cols = ["draw", "doc_id", "size"]
        offsets_df = with_prefix_sum(
            bucketed_df, "start", F.col("size"), ["source_no"], order_cols
        )
        return cls(
            materialize(offsets_df.drop("draw", RANGE_ID)), sources_df, block_words
        )

    def schedule(self) -> DataFrame:
        """Return each ``slot`` with its assigned ``source_no`` and that source's ``block`` index."""
        spark = self.sources.sparkSession
        num_slots = self.sources.agg(F.sum("blocks")).first()[0] or 0
        point = (
            F.col("slot").cast("decimal(19,0)")
            * golden_ratio_step(num_slots)
            % max(num_slots, 1)
        )
        points_df = (
            spark.range(num_slots).toDF("slot").withColumn("point", point.cast("long"))
        )
        # Without the hint, Spark estimates the grid to be as small as `sources` and broadcasts it.
        assigned_df = points_df.join(self._grid().hint("merge"), "point").drop("point")
        bucketed_df = assigned_df.withColumn(
            RANGE_ID, _int_div(F.col("slot"), num_slots // get_num_ranges(spark) + 1)
        )
        return with_prefix_sum(
            bucketed_df, "block", F.lit(1), ["source_no"], ["slot"]
        ).drop(RANGE_ID)

    def _grid(self) -> DataFrame:
        """Return each grid ``point`` with the ``source_no`` it is assigned to."""
        last_point = F.col("first_point") + F.col("blocks") - 1
        chunk_start = F.col("run")
        chunk_starts = F.sequence("first_point", last_point, F.lit(_RUN_POINTS))
        chunks_df = self.sources.where("blocks > 0").withColumn(
            "run", F.explode(chunk_starts)
        )
        repartitioned_df = chunks_df.repartition(
            get_shuffle_partitions(chunks_df.sparkSession), chunk_start
        )
        points = F.sequence(
            chunk_start, F.least(chunk_start + _RUN_POINTS - 1, last_point)
        )
        return repartitioned_df.select("source_no", F.explode(points).alias("point"))

    def pieces(self) -> DataFrame:
        """Return the mix as document segments, whose order is defined by ``slot`` and ``place``.

        Each row assigns ``n_words`` of a document, starting at ``first_word``, to offset ``place``
        within a slot. Every slot is full except possibly the last one of each source.
        """
        size = F.col("size")
        begin = F.col("begin")
        end = F.col("end")
        block_words = self.block_words
        occurrences_df = (
            self.documents.where((size > 0) & (F.col("start") < F.col("quota")))
            .withColumn(
                "begin",
                F.explode(F.sequence("start", F.col("quota") - 1, "source_size")),
            )
            .withColumn("end", F.least(begin + size, "quota"))
        )
        blocks = F.sequence(
            _int_div(begin, block_words), _int_div(end - 1, block_words)
        )
        block_begin = F.col("block") * block_words
        segment_begin = F.greatest(begin, block_begin)
        segments_df = occurrences_df.withColumn("block", F.explode(blocks))
        return segments_df.join(self.schedule(), ["source_no", "block"]).select(
            "slot",
            (segment_begin - block_begin).alias("place"),
            *("doc_id", "source", "source_no", "start", "size"),
            (segment_begin - begin).alias("first_word"),
            (F.least(end, block_begin + block_words) - segment_begin).alias("n_words"),
        )

    def usage(self) -> DataFrame:
        """Return one row per input row with ``taken``, its sampled word count including repeats.

        The counts for each source sum to its rounded target.
        """
        join_keys = ["source_no", "start", "size"]
        usage_df = (
            self.pieces().groupBy(*join_keys).agg(F.sum("n_words").alias("taken"))
        )
        joined_df = self.documents.join(usage_df, join_keys, "left").fillna(
            {"taken": 0}
        )
        return joined_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return the plan's input rows, repeated and ordered according to the mix.

        Each occurrence of a document is ordered by the scheduled position of its first word. The
        document that crosses a source's target is included if at least half of it fits. Rows with
        the same id, source and size are all repeated equally often. The sort shuffles the full text.
        """
        occurrences_df = materialize(self._whole_readings())
        join_key = F.struct("doc_id", "source", _word_count())
        keyed_df = docs.select(
            join_key.alias("key"), F.struct(*map(column, docs.columns)).alias("row")
        )
        # Numbering rows within a key costs an extra shuffle, so skip it when keys are unique.
        row_number = F.row_number().over(Window.partitionBy("key").orderBy("row.text"))
        has_duplicate_keys = not occurrences_df.where("twin > 1").isEmpty()
        numbered_df = keyed_df.withColumn(
            "twin", row_number if has_duplicate_keys else F.lit(1)
        )
        return (
            numbered_df.join(occurrences_df, ["key", "twin"])
            .orderBy("slot", "begin")
            .select("row.*")
        )

    def _whole_readings(self) -> DataFrame:
        """Return each whole-document occurrence with its first ``slot`` and source offset ``begin``.

        ``twin`` is the 1-based row number among documents with the same ``key``. If rounding within
        a key adds an occurrence beyond the target, it is assigned to the source's last slot.
        """
        size, start, quota, epoch_size = map(
            F.col, ("size", "start", "quota", "source_size")
        )
        last_epoch_words = F.least(
            F.greatest(quota % epoch_size - start, F.lit(0)), size
        )
        sampled_words = size * _int_div(quota, epoch_size) + last_epoch_words
        key_window = Window.partitionBy("key")
        offsets = F.sequence(
            start, start + (F.col("times") - 1) * epoch_size, epoch_size
        )
        occurrences_df = (
            self.documents.where(size > 0)
            .withColumn("key", F.struct("doc_id", "source", "size"))
            .withColumn("twin", F.row_number().over(key_window.orderBy(start)))
            .withColumn(
                "times",
                F.round(F.avg(sampled_words).over(key_window) / size).cast("int"),
            )
            .where("times > 0")
            .withColumn("begin", F.explode(offsets))
            .withColumn(
                "block", _int_div(F.least("begin", quota - 1), self.block_words)
            )
        )
        scheduled_df = occurrences_df.join(self.schedule(), ["source_no", "block"])
        return scheduled_df.select("key", "twin", "slot", "begin")


def _index_sources(doc_sizes_df: DataFrame) -> DataFrame:
    """Compute each source's size, ``source_no`` in code point order, and ``RANGE_ID`` partition."""
    source_order = F.col("source").asc_nulls_last()
    source_sizes_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    # Range boundaries come from sampling, so materialize the result before it is read twice.
    partitioned_df = materialize(
        source_sizes_df.repartitionByRange(source_order).withColumn(
            RANGE_ID, F.spark_partition_id()
        )
    )
    return materialize(
        with_prefix_sum(partitioned_df, "source_no", F.lit(1), [], [source_order])
    )


def _with_targets(
    sources_df: DataFrame,
    weight_fn: WeightFunction,
    fraction: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Add each source's target word count and the range of grid points assigned to its blocks."""
    size = F.col("source_size")
    weight = weight_fn(F.col("source"), F.col("source_no"))
    total_words = fraction * (sources_df.agg(F.sum(size)).first()[0] or 0)
    targets_df = (
        sources_df.withColumn(
            "target",
            allocate_with_caps(sources_df, total_words, weight, max_epochs * size),
        )
        .withColumn("quota", F.rint("target").cast("long"))
        .withColumn("blocks", _int_div(F.col("quota") + block_words - 1, block_words))
    )
    return with_prefix_sum(
        targets_df, "first_point", F.col("blocks"), [], ["source_no"]
    ).drop(RANGE_ID)
