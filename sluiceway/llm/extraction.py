"""Extract the main text of web pages by removing each host's repeated boilerplate.

Each page is tokenized into words and block boundaries. A host's token streams are concatenated, and
a suffix array finds the n-grams that occur on many distinct pages. Blocks covered by those n-grams
are removed as boilerplate, and the others are kept unchanged. Repetition can't detect adverts or
comments that differ on every page, so blocks that the markup identifies as such are also removed.

Large hosts are split into shards, each with its own suffix array. A shard emits as candidates the
n-grams whose page frequency exceeds half the required fraction. Unreported counts then sum to at
most half that fraction, so only candidates whose reported counts reach the other half are counted
across the whole host. Their number doesn't grow with host size, and the result is independent of
the sharding.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.batches import map_texts
from sluiceway.llm.hashing import byte_classes, find, mix64, hash_ngrams, hash_tokens
from sluiceway.llm.layout import ShardPlan
from sluiceway.llm.markup import ARTICLE, FURNITURE, MAIN, Blocks, read_blocks
from sluiceway.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

_WORDS_AND_BREAKS = byte_classes(" ", "\n")
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)"
# Minimum page weight in bytes, which bounds the number of pages in a shard.
_MIN_WEIGHT = 4096
_MIN_PAGES_PER_SHARD = 16
_BLOCKS_SCHEMA = "text STRING, zones STRING, shared ARRAY<INT>"
_NGRAM_COUNTS_SCHEMA = "host BIGINT, run BIGINT, pages BIGINT"


@dataclass(frozen=True)
class RepetitionThreshold:
    """A minimum page frequency, as both an absolute count and a fraction of a host's pages."""

    pages: int
    share: float

    def of(self, host_pages: np.ndarray | int) -> np.ndarray:
        """Return the required page count for hosts of the given sizes."""
        return np.maximum(self.pages, self.share * host_pages)


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for boilerplate detection.

    A block is boilerplate if repeated n-grams of ``run_tokens`` tokens cover at least ``coverage``
    of its words.

    Articles quote and copy each other, so within an ``article`` element an n-gram must occur on
    nearly all of the host's pages, and the article must be mostly non-boilerplate. The rest of a
    ``main`` element uses the ``anywhere`` threshold, as do pages with neither element.

    Rotating menus and adverts each appear on only a few of a host's pages. ``at_margins`` sets a
    lower threshold for the blocks before a page's first unique block and after its last. It doesn't
    apply to ``article`` and ``main`` elements, to any container that separates the unique text from
    the template, or to pages that consist mostly of such blocks, as duplicates do.
    """

    run_tokens: int = 5
    coverage: float = 0.7
    anywhere: RepetitionThreshold = RepetitionThreshold(pages=3, share=0.5)
    in_article: RepetitionThreshold = RepetitionThreshold(pages=10, share=0.9)
    at_margins: RepetitionThreshold | None = None

    @property
    def rarest(self) -> RepetitionThreshold:
        """The lower bound of all thresholds. Less frequent n-grams can be ignored."""
        thresholds = [t for t in (self.anywhere, self.in_article, self.at_margins) if t]
        return RepetitionThreshold(
            min(t.pages for t in thresholds), min(t.share for t in thresholds)
        )


ROTATING_TEMPLATES = BoilerplateConfig(
    at_margins=RepetitionThreshold(pages=3, share=0.01)
)


def extract_main_text(
    pages: DataFrame,
    rule: BoilerplateConfig = BoilerplateConfig(),
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and ``repeated_blocks`` for each input row.

    The full ``html`` is parsed. Character references are decoded, whitespace within a block is
    collapsed, and blocks are joined with newlines. ``repeated_blocks`` is the number of blocks
    removed for being repeated.

    Null or empty HTML yields an empty string. A page whose URL is null or has no host isn't compared
    with other pages. Duplicate rows count as separate pages. If every block of a page is repeated,
    as with duplicates, its least repeated blocks are kept. Null ids are preserved, and other columns
    are ignored.
    """
    hostname = F.lower(F.regexp_extract("url", _HOST_PATTERN, 1))
    has_host = F.coalesce(hostname != "", F.lit(False))
    host_key = F.when(has_host, F.xxhash64(hostname)).otherwise(
        F.xxhash64("page_id", "url", "html")
    )
    keyed_df = pages.select("page_id", "url", "html", host_key.alias("host"))
    weight = F.greatest(F.octet_length("html"), F.lit(_MIN_WEIGHT))
    min_threshold = rule.rarest
    # In a smaller split, one page could exceed half the fraction, making every n-gram a candidate.
    min_pages = max(
        _MIN_PAGES_PER_SHARD,
        round(3 / min_threshold.share) if min_threshold.share else 0,
    )
    shard_plan = ShardPlan.plan(keyed_df, "host", weight, shard_bytes, min_pages)
    shard_id = shard_plan.of_member(F.xxhash64("page_id", "url"))
    sharded_df = shard_plan.with_spread(keyed_df).withColumn("shard", shard_id)
    keep_cols = sharded_df.drop("html").columns
    parsed_df = map_texts(sharded_df, ["html"], keep_cols, _BLOCKS_SCHEMA, _read)
    # All three passes reuse this shuffle.
    pages_by_shard = parsed_df.repartition(shard_plan.tasks, "shard").groupBy("shard")

    def apply_cogrouped(runs: DataFrame, func: Callable, schema: str) -> DataFrame:
        """Apply ``func`` to each shard's pages, cogrouped with their hosts' n-grams."""
        replicated_df = runs.withColumn("shard", F.explode(shard_plan.of_group()))
        return pages_by_shard.cogroup(replicated_df.groupBy("shard")).applyInArrow(
            lambda shard_pages, shard_ngrams: func(shard_pages, shard_ngrams, rule),
            schema,
        )

    def filter_frequent(
        counts_df: DataFrame, threshold: RepetitionThreshold
    ) -> DataFrame:
        """Return the n-grams whose total page count meets the threshold for their host."""
        totals_df = counts_df.groupBy("host", "run").agg(F.sum("pages").alias("pages"))
        required_pages = F.greatest(
            F.lit(threshold.pages), threshold.share * F.col("members")
        )
        return totals_df.join(shard_plan.groups.drop("weight"), "host").where(
            F.col("pages") >= required_pages
        )

    candidates_df = pages_by_shard.applyInArrow(
        lambda shard_pages: _find_candidate_ngrams(shard_pages, rule),
        _NGRAM_COUNTS_SCHEMA,
    )
    page_counts_df = apply_cogrouped(
        filter_frequent(candidates_df, RepetitionThreshold(1, min_threshold.share / 2)),
        _count_ngram_pages,
        _NGRAM_COUNTS_SCHEMA,
    )
    schema = f"{parsed_df.select('page_id', 'url', 'text').schema.toDDL()}, repeated_blocks BIGINT"
    return apply_cogrouped(
        filter_frequent(page_counts_df, min_threshold), _strip_boilerplate, schema
    )


def _read(sources: pa.Array) -> list[list]:
    parsed = list(map(read_blocks, sources.to_pylist()))
    texts = ["\n".join(page.texts) for page in parsed]
    return [texts, [page.zones for page in parsed], [page.shared for page in parsed]]


def _build_token_streams(pages: pa.Table) -> RaggedArray:
    """Hash each page's words and block boundaries, salted by host so hosts share no tokens."""
    texts = pages["text"].combine_chunks().cast(pa.string())
    tokens = hash_tokens(
        pc.binary_join_element_wise("", texts, "", "\n"), _WORDS_AND_BREAKS
    )
    hosts = pages["host"].to_numpy().view(np.uint64)
    return RaggedArray(
        mix64(tokens.values + np.repeat(hosts, tokens.lengths)), tokens.offsets
    )


def build_suffix_array(stream: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort a stream's suffixes by their first ``depth`` tokens using prefix doubling.

    Returns the sorted start positions and a rank for each, shared by suffixes with equal prefixes.
    A longer repeat is a chain of such prefixes, so sorting deeper would find no further repeats.
    """
    keys, prefix_len = stream, 1
    while True:
        order = np.argsort(keys)
        sorted_keys = keys[order]
        sorted_ranks = np.cumsum(np.append(True, sorted_keys[1:] != sorted_keys[:-1]))
        if prefix_len >= depth:
            return order, sorted_ranks
        step = min(prefix_len, depth - prefix_len)
        ranks = np.zeros(len(stream) + step, np.int64)
        ranks[order] = sorted_ranks
        keys = ranks[:-step] * (len(stream) + 1) + ranks[step:]
        prefix_len = prefix_len + step


def _find_candidate_ngrams(pages: pa.Table, rule: BoilerplateConfig) -> pa.Table:
    """Return each host's frequent n-grams within this shard, with their page counts."""
    streams = _build_token_streams(pages)
    starts, ranks = build_suffix_array(streams.values, rule.run_tokens)
    page_idx = streams.owners[starts]
    in_bounds = starts + rule.run_tokens <= streams.offsets[page_idx + 1]
    starts = starts[in_bounds]
    ranks = ranks[in_bounds]
    page_idx = page_idx[in_bounds]
    group_starts = np.flatnonzero(np.diff(ranks, prepend=0))
    is_new_page = np.diff(np.sort(ranks * len(pages) + page_idx), prepend=-1) > 0
    page_counts = np.add.reduceat(is_new_page, group_starts)
    sample_page_idx = page_idx[group_starts]

    _, host_idx, host_sizes = np.unique(
        pages["host"], return_inverse=True, return_counts=True
    )
    is_split = pages["spread"].to_numpy() > 1
    local_host_pages = host_sizes[host_idx]
    split_threshold = np.floor(rule.rarest.share / 2 * local_host_pages) + 1
    is_candidate = (
        page_counts
        >= np.where(is_split, split_threshold, rule.rarest.of(local_host_pages))[
            sample_page_idx
        ]
    )
    lengths = np.full(is_candidate.sum(), rule.run_tokens)
    ngrams = RaggedArray(
        streams.values[concat_ranges(starts[group_starts][is_candidate], lengths)],
        lengths_to_offsets(lengths),
    )
    hashes = hash_ngrams(ngrams, rule.run_tokens).values.view(np.int64)
    hosts = pages["host"].take(sample_page_idx[is_candidate])
    return pa.table({"host": hosts, "run": hashes, "pages": page_counts[is_candidate]})


def _match_ngrams(
    pages: pa.Table, runs: pa.Table, rule: BoilerplateConfig
) -> RaggedArray:
    """Map each page's n-grams to their index in the sorted ``runs``, or ``len(runs)`` if absent."""
    ngrams = hash_ngrams(_build_token_streams(pages), rule.run_tokens)
    return RaggedArray(
        find(runs["run"].to_numpy(), ngrams.values.view(np.int64)), ngrams.offsets
    )


def _count_ngram_pages(
    pages: pa.Table, runs: pa.Table, rule: BoilerplateConfig
) -> pa.Table:
    """Count the pages in this shard that contain each n-gram."""
    runs = runs.select(["host", "run"]).sort_by("run")
    matches = _match_ngrams(pages if len(runs) else pages[:0], runs, rule).distinct()
    return runs.append_column(
        "pages", [np.bincount(matches.values, minlength=len(runs) + 1)[:-1]]
    )


def _strip_boilerplate(
    pages: pa.Table, runs: pa.Table, rule: BoilerplateConfig
) -> pa.Table:
    runs = runs.sort_by("run")
    page_counts, host_pages = (
        np.append(runs[name], 0) for name in ("pages", "members")
    )
    texts, removed_counts = [], []
    columns = (pages[name].to_pylist() for name in ("text", "zones", "shared"))
    for text, zones, shared_depths, matches in zip(
        *columns, _match_ngrams(pages, runs, rule), strict=True
    ):
        blocks = Blocks(text.split("\n") if text else [], zones, shared_depths)
        word_counts = np.array([block.count(" ") + 1 for block in blocks.texts], int)
        repeats = _count_block_repeats(word_counts, page_counts[matches], rule)
        keep_mask = _select_content_blocks(
            blocks, word_counts, repeats, host_pages[matches].max(initial=0), rule
        )
        texts.append("\n".join(compress(blocks.texts, keep_mask)))
        removed_counts.append(np.count_nonzero(repeats[~keep_mask]))
    stripped = pages.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )
    return stripped.append_column(
        "repeated_blocks", pa.array(removed_counts, pa.int64())
    )


def _select_content_blocks(
    blocks: Blocks,
    word_counts: np.ndarray,
    repeats: np.ndarray,
    host_pages: int,
    rule: BoilerplateConfig,
) -> np.ndarray:
    """Return a mask of the blocks that make up a page's main text."""
    is_candidate = np.array([zone != FURNITURE for zone in blocks.zones], bool)
    in_article = np.array([zone == ARTICLE for zone in blocks.zones], bool)
    thresholds = np.where(
        in_article, rule.in_article.of(host_pages), rule.anywhere.of(host_pages)
    )
    template_repeats = np.where(repeats >= thresholds, repeats, 0)
    is_content = is_candidate & (
        template_repeats == min(template_repeats[is_candidate], default=0)
    )
    if ARTICLE in blocks.zones or MAIN in blocks.zones:
        is_duplicate = (
            2 * word_counts[in_article & is_content].sum()
            < word_counts[in_article].sum()
        )
        return is_content | in_article if is_duplicate else is_content
    is_unique = is_content & (repeats == 0)
    in_unique_span = (np.cumsum(is_unique) > 0) & (np.cumsum(is_unique[::-1])[::-1] > 0)
    # A block shorter than an n-gram can look unique due to its neighbours, as in a reordered menu.
    in_container = _enclosing_container_blocks(
        is_unique & (word_counts >= rule.run_tokens), blocks.shared
    )
    contains_template = (
        in_container.all()
        or 2 * (in_container & ~is_content).sum() > (~is_content).sum()
    )
    is_core = is_content & (
        in_unique_span if contains_template else in_unique_span | in_container
    )
    return (
        is_core
        if 2 * word_counts[is_core].sum() >= word_counts[is_content].sum()
        else is_content
    )


def _enclosing_container_blocks(
    is_selected: np.ndarray, shared_depths: list[int]
) -> np.ndarray:
    """Return a block mask for the innermost multi-block container enclosing all selected blocks."""
    if not is_selected.any():
        return is_selected
    first, last = np.flatnonzero(is_selected)[[0, -1]]
    depth = min(
        shared_depths[first + 1 : last + 1],
        default=max(shared_depths[first : first + 2]),
    )
    container_ids = np.cumsum(np.less(shared_depths, depth))
    return container_ids == container_ids[first]


def _count_block_repeats(
    word_counts: np.ndarray, ngram_freqs: np.ndarray, rule: BoilerplateConfig
) -> np.ndarray:
    """Return, per block, the highest page count reached by ``rule.coverage`` of its words."""
    token_freqs = np.zeros(word_counts.sum() + len(word_counts) + 1, np.int64)
    positions = np.flatnonzero(ngram_freqs)
    np.maximum.at(
        token_freqs,
        positions[:, None] + np.arange(rule.run_tokens),
        ngram_freqs[positions, None],
    )
    starts = lengths_to_offsets(word_counts + 1)[:-1]
    token_freqs[starts] = 0
    covered_words = np.add.reduceat(token_freqs[:-1] > 0, starts)
    required_words = np.ceil(rule.coverage * word_counts).astype(int)
    repeats = np.zeros_like(word_counts)
    for block in np.flatnonzero(covered_words >= required_words):
        repeats[block] = np.sort(
            token_freqs[starts[block] :][: word_counts[block] + 1]
        )[-required_words[block]]
    return repeats
