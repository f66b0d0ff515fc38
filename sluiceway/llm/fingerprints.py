"""Similarity digests of texts, built from their statistically improbable byte windows.

This follows Roussev, "Data Fingerprinting with Similarity Digests" (2010). Each sliding window of a
text is assigned an entropy class, and the classes are ranked by their rarity in the corpus. Each
run of consecutive windows votes for its rarest, and windows with enough votes become the text's
features. These are hashed, in order, into a sequence of small Bloom filters. The similarity of two
texts measures how far the bit overlap of their filters exceeds that expected by chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.batches import split_batches, map_texts, sanitize_text
from sluiceway.llm.hashing import hash_spans, mix64
from sluiceway.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

WINDOW_SIZE = 32
MIN_VOTES = 8
ENTROPY_CLASSES = 1024
FILTER_BITS = 2048
FEATURES_PER_FILTER = 128
BITS_PER_FEATURE = 5

# An overlap must exceed that of unrelated filters by this many standard deviations to count.
_CHANCE_DEVIATIONS = 4
# Windows are processed in chunks that fit in the CPU cache.
_STRETCH = 1 << 16
_POSITION_BITS = 17
_FRACTION_BITS = 16


def _build_entropy_increments() -> np.ndarray:
    """Build a lookup table of the change in a window's n log n sum per extra occurrence of a byte.

    Entropy is derived from this sum. Fixed-point integers keep it independent of the window's
    position in a batch.
    """
    counts = np.arange(WINDOW_SIZE + 1)
    normalized = (
        counts * np.log2(np.maximum(counts, 1)) / (WINDOW_SIZE * np.log2(WINDOW_SIZE))
    )
    return np.diff(
        np.round(normalized * ((ENTROPY_CLASSES - 1) << _FRACTION_BITS))
    ).astype(np.int32)


_ENTROPY_INCREMENTS = _build_entropy_increments()


def compute_entropy_classes(data: np.ndarray) -> np.ndarray:
    """Return each window's entropy class, which is 0 if all its bytes are distinct.

    ``data`` must contain at least ``WINDOW_SIZE`` bytes.
    """
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_SIZE):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += is_equal
        matches_after[:-distance] += is_equal
    deltas = _ENTROPY_INCREMENTS.take(matches_before)
    deltas[WINDOW_SIZE:] -= _ENTROPY_INCREMENTS.take(matches_after[:-WINDOW_SIZE])
    return np.cumsum(deltas, dtype=np.int32)[WINDOW_SIZE - 1 :] >> _FRACTION_BITS


def _classify_windows(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return the texts' bytes and the entropy class of the window starting at each byte.

    Windows that extend past the end of a text get the sentinel ``ENTROPY_CLASSES``. Short texts are
    padded to one window with a byte that never occurs in UTF-8.
    """
    padded = [
        text.ljust(WINDOW_SIZE, b"\xff")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    text = RaggedArray.of_utf8(pa.array(padded, pa.large_binary()))
    classes = np.empty(len(text.values), np.int16)
    for start in range(0, len(classes) - WINDOW_SIZE + 1, _STRETCH):
        chunk_classes = compute_entropy_classes(
            text.values[start : start + _STRETCH + WINDOW_SIZE - 1]
        )
        classes[start : start + len(chunk_classes)] = chunk_classes
    classes[text.offsets[1:, None] - np.arange(1, WINDOW_SIZE)] = ENTROPY_CLASSES
    return text, classes


def _select_feature_positions(ranks: np.ndarray) -> np.ndarray:
    """Return the positions that are the leftmost minimum of at least ``MIN_VOTES`` windows.

    Each window spans ``WINDOW_SIZE`` ranks.
    """
    minima = ranks.astype(np.int32) << _POSITION_BITS | np.arange(
        len(ranks), dtype=np.int32
    )
    for power in range(WINDOW_SIZE.bit_length() - 1):
        minima = np.minimum(minima[: -(1 << power)], minima[1 << power :])
    boundaries = np.flatnonzero(np.diff(minima, prepend=-1, append=-1))
    return minima[boundaries[:-1][np.diff(boundaries) >= MIN_VOTES]] & (
        (1 << _POSITION_BITS) - 1
    )


def features(texts: pa.Array, entropy_ranks: np.ndarray) -> RaggedArray:
    """Return each text's feature hashes, in order. Every text has at least one feature."""
    text, classes = _classify_windows(texts)
    margin = WINDOW_SIZE - 1
    padded = np.pad(classes, margin, constant_values=ENTROPY_CLASSES)
    rank_by_class = np.append(entropy_ranks, ENTROPY_CLASSES).astype(np.int16)
    selected = []
    for start in range(0, len(classes), _STRETCH):
        positions = (
            _select_feature_positions(
                rank_by_class.take(padded[start : start + _STRETCH + 2 * margin])
            )
            - margin
        )
        selected.append(
            positions[(positions >= 0) & (positions < _STRETCH)].astype(np.int64)
            + start
        )
    starts = np.concatenate(selected)
    starts = starts[padded[starts + margin] < ENTROPY_CLASSES]
    hashes = mix64(hash_spans(text.values, starts, np.full(len(starts), WINDOW_SIZE)))
    return RaggedArray(hashes, np.searchsorted(starts, text.offsets))


def compute_digests(texts: pa.Array, entropy_ranks: np.ndarray) -> list[bytes]:
    """Build each text's sequence of Bloom filters from its deduplicated features."""
    hashes = features(texts, entropy_ranks)
    is_first = np.zeros(len(hashes.values), bool)
    is_first[
        np.unique(hashes.values + hashes.owners.view(np.uint64), return_index=True)[1]
    ] = True
    hashes = hashes.where(is_first)
    filter_offsets = lengths_to_offsets(-(-hashes.lengths // FEATURES_PER_FILTER))
    filter_idx = (
        concat_ranges(filter_offsets[:-1] * FEATURES_PER_FILTER, hashes.lengths)
        // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for i in range(BITS_PER_FEATURE):
        bits[filter_idx, hashes.values // FILTER_BITS**i % FILTER_BITS] = True
    return [
        digest.tobytes()
        for digest in RaggedArray(np.packbits(bits, axis=1), filter_offsets)
    ]


def compare(one: bytes, other: bytes) -> float:
    """Score the containment of the smaller digest in the larger, from 0 to 1.

    Each filter of the smaller digest is scored by its best overlap with a filter of the larger,
    normalized between chance and the maximum possible overlap. Scores are weighted by the number of
    set bits in each filter.
    """
    if one == other:
        return 1.0
    digests = sorted(
        (one, other), key=lambda digest: (int.from_bytes(digest).bit_count(), digest)
    )
    small, large = (
        np.frombuffer(d, np.uint64).reshape(-1, FILTER_BITS // 64) for d in digests
    )
    large_bits = np.bitwise_count(large).sum(axis=1, dtype=np.float64)
    weighted_sum = total_bits = 0.0
    chunk_size = _STRETCH // len(large) // 8 + 1
    for start in range(0, len(small), chunk_size):
        filters = small[start : start + chunk_size, None]
        small_bits = np.bitwise_count(filters).sum(axis=2, dtype=np.float64)
        shared_bits = np.bitwise_count(filters & large).sum(axis=2)
        expected = small_bits * large_bits / FILTER_BITS
        variance = (
            expected * (1 - small_bits / FILTER_BITS) * (1 - large_bits / FILTER_BITS)
        )
        cutoff = expected + _CHANCE_DEVIATIONS * np.sqrt(variance) + 1
        overlap = (shared_bits - cutoff) / np.maximum(
            np.minimum(small_bits, large_bits) - cutoff, 1
        )
        weighted_sum += np.maximum(overlap.max(axis=1), 0) @ small_bits[:, 0]
        total_bits += small_bits.sum()
    return float(weighted_sum / total_bits)


def rank_entropies(docs_df: DataFrame, text_col: str = "text") -> np.ndarray:
    """Rank the entropy classes by their window count across the corpus, rarest first.

    Fingerprints are only comparable if built with the same ranks, so store the ranks with them.
    """

    def count_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ENTROPY_CLASSES + 1, np.int64)
        for chunk in split_batches(batches, ["text"]):
            counts += np.bincount(
                _classify_windows(chunk["text"])[1], minlength=len(counts)
            )
        yield pa.record_batch(
            {"entropy": np.arange(ENTROPY_CLASSES), "windows": counts[:-1]}
        )

    texts_df = docs_df.select(sanitize_text(text_col).alias("text"))
    counts_df = texts_df.mapInArrow(count_windows, "entropy BIGINT, windows BIGINT")
    totals = dict(counts_df.groupBy("entropy").sum("windows").collect())
    frequencies = [totals.get(entropy, 0) for entropy in range(ENTROPY_CLASSES)]
    return np.argsort(np.argsort(frequencies, kind="stable"))


def _encode_base64(digests: list[bytes]) -> list[str]:
    return [base64.b64encode(digest).decode() for digest in digests]


def fingerprint(
    docs_df: DataFrame,
    entropy_ranks: np.ndarray,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
    against: Sequence[str] = (),
) -> DataFrame:
    """Return the ``keep`` columns and a Base64 ``fingerprint`` of the full text for each input row.

    For each text column ``x`` in ``against``, also adds ``x_fingerprint`` and ``near_x``, its
    similarity to ``text_col``. Identical texts have identical fingerprints and a similarity of 1.
    Null text is treated as empty, and a text shorter than one window matches only itself.
    """

    def fingerprint_batch(texts: pa.Array, *others: pa.Array) -> list[list]:
        digests = compute_digests(texts, entropy_ranks)
        columns = [_encode_base64(digests)]
        for other_digests in (
            compute_digests(other, entropy_ranks) for other in others
        ):
            columns += [
                _encode_base64(other_digests),
                list(map(compare, digests, other_digests)),
            ]
        return columns

    comparison_fields = (
        f"`{name}_fingerprint` STRING, `near_{name}` DOUBLE" for name in against
    )
    schema = ", ".join(["fingerprint STRING", *comparison_fields])
    return map_texts(docs_df, [text_col, *against], keep, schema, fingerprint_batch)


def fingerprint_similarity(one: Column | str, other: Column | str) -> Column:
    """Return the similarity of two stored fingerprints, from 0 to 1, or null if either is null."""

    def score_pairs(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
        scores = [
            compare(*map(base64.b64decode, pair)) if all(pair) else None
            for pair in pairs
        ]
        return pa.array(scores, pa.float64())

    return F.arrow_udf(score_pairs, "double")(one, other)
