"""Ragged arrays: variable-length lists stored in one flat array."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists, where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_utf8(cls, texts: pa.Array) -> RaggedArray:
        """Build a ragged array from the UTF-8 bytes of each text."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        if data is None or not len(texts):
            return cls(np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64))
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of each value's parent list."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> RaggedArray:
        """Select lists by index, in the order given."""
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter each list using a boolean mask aligned with ``values``."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def joined(self, offsets: np.ndarray) -> RaggedArray:
        """Concatenate groups of adjacent lists, delimited by the list indices in ``offsets``."""
        return RaggedArray(self.values, self.offsets[offsets])

    def distinct(self) -> RaggedArray:
        """Sort each list in ascending order and remove its duplicates."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first_occurrence = np.ones(len(values) + 1, bool)
        is_first_occurrence[1:-1] = values[1:] != values[:-1]
        is_first_occurrence[self.offsets] = True
        return RaggedArray(values, self.offsets).where(is_first_occurrence[:-1])

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce an array aligned with ``self.values`` to one value per list, or 0 if empty."""
        non_empty_rows = np.flatnonzero(self.lengths)
        reduced = operation.reduceat(values, self.offsets[non_empty_rows])
        result = np.zeros(len(self), reduced.dtype)
        result[non_empty_rows] = reduced
        return result
