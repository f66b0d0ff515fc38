"""Stateful rate limiter rules, where each decision depends on all previous ones.

These rules have no closed form, so each task processes its rows sequentially. Heavy keys are still
split into slices, so each slice's opening state must be resolved. All slices first run in parallel
from an empty state, and mismatched slices are rerun until every opening state equals the previous
slice's closing state. The result is exact regardless of the initial estimates.

The first pass also summarizes each slice so that the rule can predict its closing state from a
different opening state. Predictions cover idle limiters, steady traffic and sustained backlogs,
which converge in two or three passes for any number of slices. Each misprediction can add a pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sluiceway.operators import kernels
from sluiceway.operators.kernels import State
from sluiceway.operators.slices import SLICE, SlicePlan, is_heavy_key, slice_rows
from sluiceway.operators.throttle import Limiter
from sluiceway.sources.scratch import materialize

NO_DEADLINE = 2**63 - 1
_SLICES_PER_TASK = 4
_SUMMARY_SCHEMA = """
    slice BIGINT, burst BIGINT, period BIGINT, closing ARRAY<BIGINT>, outline ARRAY<BIGINT>
"""


def sort_for_kernel(labelled_df: DataFrame, slices: SlicePlan) -> DataFrame:
    """Repartition by slice, sort within partitions and flag each slice's first row for a kernel."""
    return (
        slices.spread(labelled_df)
        .withColumn("_opens", F.row_number().over(slices.window()) == 1)
        .sortWithinPartitions(SLICE, *slices.keys, *slices.order)
    )


def apply_rule(
    rows: DataFrame,
    limiter: Limiter,
    rule: kernels.Rule,
    deadline: Column | None = None,
) -> DataFrame:
    """Add ``grant_ms`` and ``wait_ms`` by applying ``rule`` to each key's rows in arrival order."""
    if limiter.served_by:
        raise ValueError("sequential rules serve rows in the order of their time")
    slices, labelled_df = slice_rows(
        rows, limiter.keys, limiter.order, _SLICES_PER_TASK
    )
    input_cols = {
        "_time": F.col(limiter.time).cast("long"),
        "_deadline": F.coalesce(F.lit(deadline), F.lit(NO_DEADLINE)),
        "_burst": limiter.burst_column,
        "_period": limiter.period_column,
    }
    opening_states: dict[int, State] = {}
    if slices.heavy_keys:
        heavy_df = labelled_df.where(is_heavy_key()).withColumns(input_cols)
        materialized_df = materialize(
            heavy_df.select(SLICE, *slices.keys, *slices.order, *input_cols)
        )
        opening_states = _resolve_opening_states(materialized_df, slices, rule)
    sorted_df = sort_for_kernel(labelled_df, slices).withColumns(input_cols)
    grants = sorted_df.mapInArrow(
        lambda batches: kernels.serve(batches, rule, opening_states),
        StructType([*sorted_df.schema, StructField("grant_ms", LongType())]),
    )
    wait = F.col("grant_ms") - F.col("_time")
    return grants.select(*rows.columns, "grant_ms", wait.alias("wait_ms"))


@dataclass(frozen=True)
class _SliceOutcome:
    """The result of running one slice from a given opening state."""

    limit: kernels.SheddingSlidingLog | kernels.FixedWindow
    opening: State
    closing: State
    outline: list[int]

    def closing_from(self, opening: State) -> State:
        """Predict the closing state from ``opening``, falling back to the observed closing state."""
        has_changed = opening != self.opening
        return has_changed and self.limit.predict(self.outline, opening) or self.closing


def _resolve_opening_states(
    heavy: DataFrame, slices: SlicePlan, rule: kernels.Rule
) -> dict[int, State]:
    """Compute each slice's exact opening state. Collects O(burst) values per slice to the driver."""
    outcomes: dict[int, _SliceOutcome] = {}
    pending: dict[int, State] = {
        slice_id: () for slice_ids in slices.heavy_keys for slice_id in slice_ids
    }
    while True:
        outcomes |= _try(heavy, slices, rule, pending)
        pending = {}
        for slice_ids in slices.heavy_keys:
            state = ()
            # A key's first slice is empty if its earliest rows all tie with its first split point.
            for slice_id in filter(outcomes.__contains__, slice_ids):
                outcome = outcomes[slice_id]
                if outcome.opening != state:
                    pending[slice_id] = state
                state = outcome.closing_from(state)
        if not pending:
            return {slice_id: outcome.opening for slice_id, outcome in outcomes.items()}


def _try(
    heavy: DataFrame, slices: SlicePlan, rule: kernels.Rule, openings: dict[int, State]
) -> dict[int, _SliceOutcome]:
    sorted_df = sort_for_kernel(heavy.where(F.col(SLICE).isin(list(openings))), slices)
    summaries = sorted_df.drop(*slices.keys, *slices.order).mapInArrow(
        lambda batches: kernels.summarize_slices(batches, rule, openings),
        _SUMMARY_SCHEMA,
    )
    return {
        slice_id: _SliceOutcome(
            rule(burst, period), openings[slice_id], tuple(closing_state), summary
        )
        for slice_id, burst, period, closing_state, summary in summaries.collect()
    }
