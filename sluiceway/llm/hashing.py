"""Vectorized 64-bit hashing of tokens and n-grams for batches of texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from sluiceway.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

# 2**64 divided by the golden ratio, and the multipliers of the SplitMix64 finalizer.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_classes(separators: str, punctuation: str = "") -> bytes:
    """Build a byte class lookup table for :func:`hash_tokens`.

    Separators are dropped, and each run of punctuation becomes its own token.
    """
    return bytes(
        0 if chr(b) in separators else 2 if chr(b) in punctuation else 1
        for b in range(256)
    )


SPACED_WORDS = byte_classes(string.whitespace)
BARE_WORDS = byte_classes(string.whitespace + string.punctuation)
WORDS_AND_MARKS = byte_classes(string.whitespace, string.punctuation)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def generate_seeds(count: int) -> np.ndarray:
    """Generate ``count`` deterministic, pseudorandom odd integers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_GAMMA) | 1


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash non-empty spans of a byte array, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) << 3
    chunk_sizes = np.minimum(np.repeat(lengths, chunk_counts) - chunk_offsets, 8)
    chunks = (
        uint64_view[np.repeat(starts, chunk_counts) + chunk_offsets]
        & _LOW_BYTE_MASKS[chunk_sizes]
    )
    chunk_hashes = mix64(
        chunks + (chunk_offsets + chunk_sizes).view(np.uint64) * _GOLDEN_GAMMA
    )
    return np.add.reduceat(chunk_hashes, lengths_to_offsets(chunk_counts)[:-1])


def hash_tokens(texts: pa.Array, class_table: bytes) -> RaggedArray:
    """Tokenize each text and hash its tokens. A token is a maximal run of bytes of one class."""
    text = RaggedArray.of_utf8(texts)
    classes = np.frombuffer(text.values.tobytes().translate(class_table), np.uint8)
    is_boundary = np.ones(len(classes) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[text.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_idx = np.flatnonzero(classes[boundaries[:-1]])
    starts = boundaries[token_idx]
    hashes = hash_spans(text.values, starts, boundaries[token_idx + 1] - starts)
    return RaggedArray(hashes, np.searchsorted(starts, text.offsets))


def hash_ngrams(tokens: RaggedArray, n: int, keep_short: bool = False) -> RaggedArray:
    """Hash each n-gram. With ``keep_short``, a non-empty text under ``n`` tokens yields one hash."""
    lengths = tokens.lengths
    starts = tokens.offsets[:-1] + np.arange(len(tokens)) * (n - 1)
    size = len(tokens.values) + len(tokens) * (n - 1)
    padded = np.zeros(size + n, np.uint64)
    padded[concat_ranges(starts, lengths)] = tokens.values
    sums = sum(padded[i : i + size] * seed for i, seed in enumerate(generate_seeds(n)))
    counts = np.maximum(lengths - n + 1, np.minimum(lengths, int(keep_short)))
    return RaggedArray(
        mix64(sums[concat_ranges(starts, counts)]), lengths_to_offsets(counts)
    )


def find(ascending: np.ndarray, sought: np.ndarray) -> np.ndarray:
    """Return each ``sought`` value's index in a sorted array, or the array's length if absent."""
    indices = np.searchsorted(ascending, sought)
    if len(ascending):
        indices[ascending.take(indices, mode="clip") != sought] = len(ascending)
    return indices
