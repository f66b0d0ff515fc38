"""Sequential loops that Spark expressions cannot express. They run on executors, on Arrow batches.

Batches are sorted by slice, key and processing order, and ``_opens`` marks each slice's first row.
No kernel needs to load all of a key's rows into memory.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

State = tuple[int, ...]


@dataclass(frozen=True)
class SheddingSlidingLog:
    """Sliding log rate limiter that drops requests that would be granted after their deadline.

    Dropped requests consume no quota. The state is the last ``burst`` grant times.
    """

    burst: int
    period: int

    def serve(
        self, state: State, times: np.ndarray, deadlines: np.ndarray
    ) -> tuple[list, State]:
        """Return each request's grant time (None if dropped) and the updated state."""
        recent_grants = deque(state, self.burst)
        grants = []
        for arrival, deadline in zip(times.tolist(), deadlines.tolist()):
            grant = (
                max(arrival, recent_grants[0] + self.period)
                if len(recent_grants) == self.burst
                else arrival
            )
            if grant <= deadline:
                recent_grants.append(grant)
            grants.append(grant if grant <= deadline else None)
        return grants, tuple(recent_grants)

    def outline(self, times: np.ndarray, grants: list) -> list[int]:
        """Summarize a slice for :meth:`predict` as its grant count and last arrival time."""
        return [len(grants) - grants.count(None), int(times[-1])]

    def predict(self, summary: Sequence[int], state: State) -> State | None:
        """Predict the slice's closing state from the opening ``state``.

        Returns None unless a backlog remains after granting at the full rate.
        """
        grant_count, last_arrival = summary
        if len(state) < self.burst:
            return None
        offsets = (divmod(grant_count + i, self.burst) for i in range(self.burst))
        closing_state = tuple(
            state[slot] + periods * self.period for periods, slot in offsets
        )
        return closing_state if closing_state[0] >= last_arrival else None


@dataclass(frozen=True)
class FixedWindow:
    """Fixed window rate limiter that allows ``burst`` grants per window of length ``period``.

    A grant outside any window starts a new one. The state is the last window's start time and grant
    count. If a window starts at its first row's arrival, later grants don't depend on earlier rows.
    """

    burst: int
    period: int

    def serve(
        self, state: State, times: np.ndarray, _: np.ndarray
    ) -> tuple[np.ndarray, State]:
        """Return each request's grant time and the updated state."""
        window_start, used = state or (int(times[0]), 0)
        grants = times.copy()
        for row, window_start in self._walker(times)(-used, window_start):
            grants[max(row, 0)] = max(grants[max(row, 0)], window_start)
        return np.maximum.accumulate(grants), (window_start, len(times) - row)

    def outline(self, times: np.ndarray, _grants: object) -> list[int]:
        """Summarize a slice as its size plus four values per row that could start its first window.

        The values are the row's arrival time, the two-part closing state if the window starts on
        arrival, and the earliest start time at which the slice's windows are full and contiguous.
        """
        iter_windows = self._walker(times)
        closing_cache = {}
        summary = [len(times)]
        last_arrivals = times[
            np.minimum(np.arange(len(times)) + self.burst, len(times)) - 1
        ]
        min_full_starts = np.maximum(times, last_arrivals - self.period + 1)
        for first_row, arrival in enumerate(times[: self.burst + 1].tolist()):
            visited = []
            for window in iter_windows(first_row, arrival):
                if window in closing_cache:
                    break
                visited.append(window)
            closing_state = closing_cache.get(
                window, (window[1], len(times) - window[0])
            )
            closing_cache |= dict.fromkeys(visited, closing_state)
            starts = min_full_starts[first_row :: self.burst]
            summary += [
                arrival,
                *closing_state,
                int((starts - np.arange(len(starts)) * self.period).max()),
            ]
        return summary

    def predict(self, summary: Sequence[int], state: State) -> State | None:
        """Predict the slice's closing state from the opening ``state``.

        Returns None if the slice starts with a backlog that drains within the slice.
        """
        num_rows, arrivals = summary[0], summary[1::4]
        window_start, used = state or (arrivals[0] - self.period, 0)
        first_row = bisect_left(
            arrivals, window_start + self.period, hi=min(self.burst - used, num_rows)
        )
        if first_row == num_rows:
            return window_start, used + num_rows
        arrival, *closing_state, min_full_start = summary[
            1 + 4 * first_row : 5 + 4 * first_row
        ]
        next_start = max(arrival, window_start + self.period)
        if next_start == arrival:
            return tuple(closing_state)
        num_windows, remainder = divmod(num_rows - 1 - first_row, self.burst)
        return (
            (next_start + num_windows * self.period, remainder + 1)
            if next_start >= min_full_start
            else None
        )

    def _walker(
        self, times: np.ndarray
    ) -> Callable[[int, int], Iterator[tuple[int, int]]]:
        """Return a function that yields ``(first row, start time)`` from a given window onward.

        It skips low traffic, jumping to the last idle gap before a period with more than ``burst``
        arrivals.
        """
        num_rows, arrivals = len(times), times.tolist()
        spans = times[self.burst :] - times[: max(num_rows - self.burst, 0)]
        overload_rows = [*np.flatnonzero(spans < self.period).tolist(), num_rows]
        gap_ends = [0, *(np.flatnonzero(np.diff(times) >= self.period) + 1).tolist()]

        def iter_windows(row: int, window_start: int) -> Iterator[tuple[int, int]]:
            while True:
                yield row, window_start
                window_end = window_start + self.period
                row = bisect_left(
                    arrivals, window_end, max(row, 0), min(row + self.burst, num_rows)
                )
                if row == num_rows:
                    return
                if arrivals[row] >= window_end:
                    next_overload = overload_rows[bisect_left(overload_rows, row)]
                    row = max(row, gap_ends[bisect_right(gap_ends, next_overload) - 1])
                window_start = max(arrivals[row], window_end)

        return iter_windows


Rule = type[SheddingSlidingLog] | type[FixedWindow]


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int, int, bool]]:
    """Split a batch at slice boundaries into ``(start, stop, is_slice_start)`` row ranges."""
    is_slice_start = batch["_opens"].to_numpy(zero_copy_only=False)
    bounds = sorted({0, *np.flatnonzero(is_slice_start).tolist(), batch.num_rows})
    return (
        (start, stop, bool(is_slice_start[start])) for start, stop in pairwise(bounds)
    )


def _extract_input_arrays(batch: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
    return (
        batch[name].to_numpy()
        for name in ("_slice", "_time", "_deadline", "_burst", "_period")
    )


def serve(
    batches: Iterable[pa.RecordBatch], rule: Rule, opening_states: Mapping[int, State]
) -> Iterator[pa.RecordBatch]:
    """Add ``grant_ms``, starting each slice from its opening state."""
    for batch in filter(len, batches):
        slice_ids, times, deadlines, bursts, periods = _extract_input_arrays(batch)
        grant_arrays = []
        for start, stop, is_slice_start in _runs(batch):
            if is_slice_start:
                state = opening_states.get(slice_ids[start], ())
            limiter = rule(int(bursts[start]), int(periods[start]))
            grants, state = limiter.serve(
                state, times[start:stop], deadlines[start:stop]
            )
            grant_arrays.append(pa.array(grants, pa.int64()))
        yield batch.append_column("grant_ms", pa.concat_arrays(grant_arrays))


def summarize_slices(
    batches: Iterable[pa.RecordBatch], rule: Rule, opening_states: Mapping[int, State]
) -> Iterator[pa.RecordBatch]:
    """Apply the rule to each slice and yield its closing state and summary, without the grants."""
    for chunk in _iter_slice_chunks(batches, max_rows=sys.maxsize):
        slice_ids, times, deadlines, bursts, periods = _extract_input_arrays(
            pa.Table.from_batches(chunk)
        )
        limiter = rule(int(bursts[0]), int(periods[0]))
        grants, closing_state = limiter.serve(
            opening_states[slice_ids[0]], times, deadlines
        )
        list_cols = {
            "closing": closing_state,
            "outline": limiter.outline(times, grants),
        }
        yield pa.record_batch(
            {"slice": slice_ids[:1], "burst": bursts[:1], "period": periods[:1]}
            | {
                name: pa.array([values], pa.list_(pa.int64()))
                for name, values in list_cols.items()
            }
        )


def compute_max_wait(arrivals: np.ndarray, burst: int, period: int) -> int:
    """Return the maximum sliding log wait for arrival times sorted in ascending order."""
    num_bursts = -(-len(arrivals) // burst)
    shifted_arrivals = (
        np.resize(arrivals, (num_bursts, burst))
        - np.arange(num_bursts)[:, None] * period
    )
    waits = np.maximum.accumulate(shifted_arrivals) - shifted_arrivals
    return int(waits.ravel()[: len(arrivals)].max())


def find_min_burst(arrivals: np.ndarray, period: int, max_wait: int) -> int:
    """Return the smallest burst with no wait above ``max_wait``. Arrivals must be ascending."""
    period_counts = np.searchsorted(arrivals, arrivals + period) - np.arange(
        len(arrivals)
    )
    candidates = range(1, int(period_counts.max()))
    return 1 + bisect_left(
        candidates,
        True,
        key=lambda burst: compute_max_wait(arrivals, burst, period) <= max_wait,
    )


def _iter_slice_chunks(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[list[pa.RecordBatch]]:
    """Yield chunks of consecutive rows, ending each at a slice boundary or at ``max_rows`` or more."""
    chunk: list[pa.RecordBatch] = []
    num_rows = 0
    for batch in batches:
        for start, stop, is_slice_start in _runs(batch):
            if chunk and (is_slice_start or num_rows >= max_rows):
                yield chunk
                chunk, num_rows = [], 0
            chunk.append(batch[start:stop])
            num_rows += stop - start
    if chunk:
        yield chunk


def size_bursts(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], max_wait: int, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Compute the minimum burst for each chunk, independently of the key's other chunks."""
    results: list[dict] = []
    for chunk in _iter_slice_chunks(batches, max_rows):
        key_row = chunk[0].select(keys)[:1]
        period = chunk[0]["_period"][0].as_py()
        arrivals = np.concatenate([batch["_time"].to_numpy() for batch in chunk])
        burst = find_min_burst(arrivals, period, max_wait)
        metrics = {
            "requests": len(arrivals),
            "min_burst": burst,
            "max_wait_ms": compute_max_wait(arrivals, burst, period),
        }
        results.append(key_row.to_pylist()[0] | metrics)
        schema = pa.schema([*key_row.schema, *((name, pa.int64()) for name in metrics)])
        if len(results) >= max_rows:
            yield pa.RecordBatch.from_pylist(results, schema)
            results = []
    if results:
        yield pa.RecordBatch.from_pylist(results, schema)
