"""Rate limiting for DataFrames: compute each row's grant time at ``burst`` grants per period and key.

Uses the sliding window log algorithm. A row is granted on arrival or one period after the grant
``burst`` positions earlier, whichever is later, so no period contains more than ``burst`` grants::

    grant[i] = max(arrival[i], grant[i - burst] + period)

The recurrence looks sequential, but rows ``burst`` positions apart form an independent subsequence,
called a lane. With ``turn = i div burst``, it reduces to a running maximum within each lane::

    grant[i] = turn[i] * period + max(arrival[j] - turn[j] * period  for j <= i in the lane)

Throttling therefore takes two windows and one shuffle. Earlier rows only impose a lower bound on
each lane, so a skewed key can be processed in slices, and a table incrementally, with the lower
bounds applied afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType, TimestampNTZType

from sluiceway.functions.times import floor_div
from sluiceway.operators.slices import (
    SLICE,
    SlicePlan,
    is_heavy_key,
    slice_rows,
    cumulative_window,
)
from sluiceway.sources.scratch import materialize

MAX_BROADCAST_LANES = 2_000_000

_RESULT_SCHEMA = (
    StructType()
    .add("grant_ms", "long")
    .add("wait_ms", "long")
    .add("position", "long")
    .add("is_late", "boolean")
)


@dataclass(frozen=True)
class Limiter:
    """A rate limit and the columns that it applies to.

    Attributes:
        keys: Grouping columns. Rows with the same key share a quota; nulls compare as equal.
        time: Non-null integer column holding the arrival time.
        tiebreak: Columns that order rows with equal times.
        burst: Grants per period, as a literal or a column that is constant within a key.
        period: Period length in the unit of ``time``, specified like ``burst``.
        served_by: Column to order rows by instead of ``time``. A row then queues behind all
            preceding rows, even if it arrived earlier.
    """

    keys: Sequence[str]
    time: str
    tiebreak: Sequence[str]
    burst: int | str
    period: int | str
    served_by: str | None = None

    def __post_init__(self) -> None:
        if isinstance(self.keys, str) or isinstance(self.tiebreak, str):
            raise TypeError("keys and tiebreak are lists of column names")
        if conflicts := {*self.keys, self.time, *self.order} & {*_RESULT_SCHEMA.names}:
            raise ValueError(
                f"rename {sorted(conflicts)}: the throttle adds columns of that name"
            )
        for name, limit in (("burst", self.burst), ("period", self.period)):
            if not isinstance(limit, str) and limit < 1:
                raise ValueError(f"{name} must be at least 1, not {limit}")

    @property
    def order(self) -> tuple[str, ...]:
        """The sort columns that define the processing order within a key."""
        return (self.served_by or self.time, *self.tiebreak)

    @property
    def burst_column(self) -> Column:
        """Each row's burst. A value below 1 fails the job."""
        return _validate_limit("burst", self.burst)

    @property
    def period_column(self) -> Column:
        """Each row's period. A value below 1 fails the job."""
        return _validate_limit("period", self.period)


def _validate_limit(name: str, limit: int | str) -> Column:
    if not isinstance(limit, str):
        return F.lit(limit).cast("long")
    error = F.raise_error(f"{name} must be at least 1 in column {limit}")
    return F.when(F.col(limit) >= 1, F.col(limit).cast("long")).otherwise(error)


def throttle(
    rows: DataFrame,
    limiter: Limiter,
    state: DataFrame | None = None,
    overrides: DataFrame | None = None,
    slices: SlicePlan | None = None,
) -> DataFrame:
    """Compute the grant time of every row. Rows over the limit are delayed, never dropped.

    Adds ``grant_ms``, ``wait_ms``, ``position`` (the number of preceding rows for the key) and
    ``is_late`` (whether any of those arrived after this row). Pass ``state`` from
    :func:`compute_closing_state` to resume as if the earlier rows were part of the input.
    ``overrides`` has at most one row per key; its non-key columns, such as the burst, override
    those of the matching rows. Neither adds a shuffle of the input.

    The input is scanned more than once, starting with an eager scan to detect skewed keys.
    Materialize it if it is expensive to compute or non-deterministic. Precomputed ``slices`` skip
    that scan; if they contain no skewed key, the input is scanned only once.
    """
    if slices is None or slices.has_long_tie:
        slices, labelled = slice_rows(rows, limiter.keys, limiter.order)
    elif (slices.keys, slices.order) == (tuple(limiter.keys), limiter.order):
        labelled = slices.label(rows)
    else:
        raise ValueError("the slices must be planned for the limiter's keys and order")
    partitioned = slices.spread(labelled)
    if overrides is not None:
        override_cols = overrides.drop(*limiter.keys).columns
        override_exprs = {
            name: F.coalesce(F.col("_own")[name], name) for name in override_cols
        }
        partitioned = slices.attach(partitioned, overrides, "_own").withColumns(
            override_exprs
        )
    queued = partitioned.withColumns(
        _queue_position_columns(limiter, slices, takes_part=F.lit(True))
    )
    scheduled = _schedule(queued, limiter, slices)
    if state is not None:
        scheduled = _resume_from_state(
            slices.attach(scheduled, state, "_state"), limiter
        )
    return _with_results(scheduled, rows.columns, limiter)


def throttle_and_flag_busy_periods(
    rows: DataFrame, limiter: Limiter, flag_col: str, condition: Column
) -> DataFrame:
    """Throttle the rows and set ``flag_col`` in each busy period where any row meets ``condition``.

    A busy period starts with a row that arrives at least one limiter period after the previous
    grant, so busy periods are independent. To avoid adding a shuffle to :func:`throttle`, the first
    and last busy periods in each slice of a skewed key are always flagged.
    """
    slices, labelled = slice_rows(rows, limiter.keys, limiter.order)
    queued = slices.spread(labelled).withColumns(
        _queue_position_columns(limiter, slices, F.lit(True))
    )
    slice_window = Window.partitionBy(SLICE, *limiter.keys)
    ordered_window = slice_window.orderBy("position")
    is_start = (
        F.col("_latest")
        >= F.lag("grant_ms").over(ordered_window) + limiter.period_column
    )
    busy_period = F.col("_stretch")
    is_match = F.coalesce(condition, F.lit(False))
    has_match = F.max(is_match).over(
        Window.partitionBy(SLICE, *limiter.keys, busy_period)
    )
    is_boundary = is_heavy_key() & (
        (busy_period == 0) | (busy_period == F.max(busy_period).over(slice_window))
    )
    flagged = (
        _schedule(queued, limiter, slices)
        .withColumn(
            "_stretch", F.count_if(is_start).over(cumulative_window(ordered_window))
        )
        .withColumn(flag_col, has_match | is_boundary)
    )
    return _with_results(flagged, [*rows.columns, flag_col], limiter)


def throttle_scenarios(
    rows: DataFrame,
    limiter: Limiter,
    scenario_col: str,
    takes_part: Mapping[int, Column],
) -> DataFrame:
    """Throttle the rows independently for each scenario, shuffling and ranking them only once.

    ``takes_part`` maps each scenario to its row filter. A row is emitted once per matching
    scenario, identified in ``scenario_col``, which may also be the limiter's burst or period column.
    """
    slices, labelled = slice_rows(rows, limiter.keys, limiter.order)

    def build_position_struct(scenario: int, condition: Column) -> Column:
        fields = {
            scenario_col: F.lit(scenario),
            **_queue_position_columns(limiter, slices, condition),
        }
        return F.when(
            condition, F.struct(*(field.alias(name) for name, field in fields.items()))
        )

    columns = rows.drop(scenario_col, *_RESULT_SCHEMA.names).columns
    queued = (
        slices.spread(labelled)
        .withColumn(
            "_places", F.array(*starmap(build_position_struct, takes_part.items()))
        )
        .select(*columns, SLICE, F.inline("_places"))
        .where(F.col(scenario_col).isNotNull())
    )
    scheduled = _schedule(queued, limiter, slices, [scenario_col])
    return _with_results(scheduled, [*columns, scenario_col], limiter)


def _queue_position_columns(
    limiter: Limiter, slices: SlicePlan, takes_part: Column
) -> dict[str, Column]:
    """Return expressions for ``position`` within the slice and ``_latest``, the running max time."""
    time = F.col(limiter.time)
    window = cumulative_window(slices.window())
    return {
        "position": F.count(F.when(takes_part, 1)).over(window) - 1,
        "_latest": (
            F.max(F.when(takes_part, time)).over(window) if limiter.served_by else time
        ),
    }


def _schedule(
    queued: DataFrame,
    limiter: Limiter,
    slices: SlicePlan,
    scenario_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``grant_ms`` and convert slice-relative positions to key-relative positions."""
    position = F.col("position")
    turn_start = F.col("_turn_start")
    queued = queued.withColumns(
        {
            "_lane": position % limiter.burst_column,
            "_turn_start": _turn_start(position, limiter),
        }
    )
    lane_window = cumulative_window(
        Window.partitionBy("_lane", SLICE, *scenario_cols, *limiter.keys).orderBy(
            position
        )
    )
    scheduled = queued.withColumn(
        "grant_ms", turn_start + F.max(F.col("_latest") - turn_start).over(lane_window)
    )
    if not slices.heavy_keys:
        return scheduled
    lower_bounds = _compute_lane_lower_bounds(
        queued.where(is_heavy_key()), limiter, scenario_cols
    )
    joined = scheduled.join(lower_bounds, [SLICE, *scenario_cols, "_lane"], "left")
    return _apply_queue_offsets(
        joined, F.col("_served"), F.col("_seen"), turn_start + F.col("_floor")
    )


def _compute_lane_lower_bounds(
    skewed_rows: DataFrame, limiter: Limiter, scenario_cols: Sequence[str]
) -> DataFrame:
    """Compute the offsets and lower bounds from preceding slices, per slice and lane of a skewed key.

    ``_served`` is the row count of the preceding slices, ``_seen`` is their latest arrival time,
    and ``_floor`` is the lower bound on the grant time of the lane's first row.
    """
    group_keys = [*limiter.keys, *scenario_cols]
    join_keys = [SLICE, *scenario_cols]
    limits = (
        limiter.burst_column.alias("_burst"),
        limiter.period_column.alias("_period"),
    )
    lane_stats = materialize(
        skewed_rows.groupBy(SLICE, "_lane", *group_keys, *limits).agg(
            F.count("*").alias("_rows"),
            F.max("_latest").alias("_latest"),
            F.max(F.col("_latest") - F.col("_turn_start")).alias("_origin"),
        )
    )
    preceding_slices = cumulative_window(
        Window.partitionBy(*group_keys).orderBy(SLICE), inclusive=False
    )
    slice_offsets = lane_stats.groupBy(SLICE, *group_keys).agg(
        F.coalesce(F.sum(F.sum("_rows")).over(preceding_slices), F.lit(0)).alias(
            "_served"
        ),
        F.max(F.max("_latest")).over(preceding_slices).alias("_seen"),
    )
    # Lanes and turns are numbered from the start of each slice. Make them relative to the key.
    first_position = F.col("_served") + F.col("_lane")
    time_offset = floor_div(first_position, F.col("_burst")) * F.col("_period")
    lane_window = Window.partitionBy(
        *group_keys, first_position % F.col("_burst")
    ).orderBy(SLICE)
    preceding_max = F.max(F.greatest("_origin", "_seen") - time_offset).over(
        cumulative_window(lane_window, inclusive=False)
    )
    lower_bounds = lane_stats.join(
        F.broadcast(slice_offsets.drop(*limiter.keys)), join_keys
    ).select(
        *join_keys,
        "_lane",
        "_served",
        "_seen",
        F.greatest(preceding_max + time_offset, "_seen").alias("_floor"),
    )
    # The slice count is bounded but the lane count is not, so use a shuffle join above the threshold.
    return (
        F.broadcast(lower_bounds)
        if lane_stats.count() <= MAX_BROADCAST_LANES
        else lower_bounds
    )


def _resume_from_state(scheduled: DataFrame, limiter: Limiter) -> DataFrame:
    """Adjust positions and grant times for the earlier rows summarized in the ``_state`` struct."""
    position = F.col("position")
    state = F.col("_state")
    recent_grants = state["recent_grants_ms"]
    latest_arrival = state["latest_arrival_ms"]
    negative_index = position % limiter.burst_column - limiter.burst_column
    last_lane_grant = F.when(
        -negative_index <= F.size(recent_grants),
        F.element_at(recent_grants, negative_index.cast("int")),
    )
    lower_bound = F.greatest(last_lane_grant + limiter.period_column, latest_arrival)
    return _apply_queue_offsets(
        scheduled,
        state["grants"],
        latest_arrival,
        _turn_start(position, limiter) + lower_bound,
    )


def _turn_start(position: Column, limiter: Limiter) -> Column:
    return floor_div(position, limiter.burst_column) * limiter.period_column


def _apply_queue_offsets(
    scheduled: DataFrame,
    position_offset: Column,
    latest_arrival: Column,
    lower_bound: Column,
) -> DataFrame:
    return scheduled.withColumns(
        {
            "position": F.col("position") + F.coalesce(position_offset, F.lit(0)),
            "_latest": F.greatest("_latest", latest_arrival),
            "grant_ms": F.greatest("grant_ms", lower_bound),
        }
    )


def _with_results(
    scheduled: DataFrame, columns: Sequence[str], limiter: Limiter
) -> DataFrame:
    time = F.col(limiter.time)
    return scheduled.select(
        *(name for name in columns if name not in _RESULT_SCHEMA.names),
        "grant_ms",
        (F.col("grant_ms") - time).alias("wait_ms"),
        "position",
        (time < F.col("_latest")).alias("is_late"),
    )


def throttle_timestamps(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    tiebreak: Sequence[str],
    burst: int,
    period: timedelta,
) -> DataFrame:
    """Throttle by a timestamp column at microsecond precision. Adds ``grant_ts`` and ``wait_us``."""
    if isinstance(rows.schema[time].dataType, TimestampNTZType):
        since_epoch = F.col(time) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        micros = (since_epoch.cast("decimal(20, 6)") * 1_000_000).cast("long")
        grant_ts = F.col(time) + F.expr("INTERVAL '0.000001' SECOND") * F.col("wait_ms")
    else:
        micros = F.unix_micros(time)
        grant_ts = F.timestamp_micros("grant_ms")
    limiter = Limiter(
        keys, "_micros", tiebreak, burst, period // timedelta(microseconds=1)
    )
    return throttle(rows.withColumn("_micros", micros), limiter).select(
        *rows.columns, grant_ts.alias("grant_ts"), F.col("wait_ms").alias("wait_us")
    )


def compute_closing_state(
    grants: DataFrame,
    limiter: Limiter,
    opening: DataFrame | None = None,
    horizon: int | None = None,
    changed_only: bool = False,
) -> DataFrame:
    """Compute each key's limiter state after applying ``grants`` to the ``opening`` state.

    Returns one row per key: ``grants`` is the grant count, ``recent_grants_ms`` holds the last
    ``burst`` grant times in ascending order, and ``latest_arrival_ms`` is the maximum arrival time.
    The state does not affect rows arriving at or after ``idle_from_ms``. Each lane is reduced to
    its last grant before the shuffle, so a key's volume affects neither size nor skew.

    ``horizon`` is a watermark: the caller guarantees that no future row has an earlier time. State
    that is idle by then is evicted. Eviction changes no grant times, but restarts the key's
    positions at 0. With ``changed_only``, keys without new grants are omitted.
    """
    idle_from = F.col("grant_ms") + limiter.period_column
    if horizon is not None:
        grants = grants.where(idle_from > horizon)
        opening = (
            None if opening is None else opening.where(F.col("idle_from_ms") > horizon)
        )
    burst = limiter.burst_column
    partial_states = grants.groupBy(
        *limiter.keys, burst.alias("_burst"), (F.col("position") % burst).alias("_lane")
    ).agg(
        (F.max("position") + 1).alias("grants"),
        F.array(F.max("grant_ms")).alias("recent_grants_ms"),
        F.max(limiter.time).cast("long").alias("latest_arrival_ms"),
        F.max(idle_from).alias("idle_from_ms"),
    )
    if opening is not None:
        partial_states = partial_states.unionByName(opening, allowMissingColumns=True)
    grant_times_desc = F.sort_array(
        F.flatten(F.collect_list("recent_grants_ms")), asc=False
    )
    num_retained = F.least(F.max("_burst"), F.size(grant_times_desc)).cast("int")
    closing_state = partial_states.groupBy(*limiter.keys).agg(
        F.max("grants").alias("grants"),
        F.reverse(F.slice(grant_times_desc, 1, num_retained)).alias("recent_grants_ms"),
        F.max("latest_arrival_ms").alias("latest_arrival_ms"),
        F.max("idle_from_ms").alias("idle_from_ms"),
        F.count("_burst").alias("_changes"),
    )
    return (
        closing_state.where("_changes > 0") if changed_only else closing_state
    ).drop("_changes")


def grant_schema(rows: StructType) -> StructType:
    """Return the output schema of :func:`throttle` for the given input schema."""
    return StructType(
        [
            *(field for field in rows if field.name not in _RESULT_SCHEMA.names),
            *_RESULT_SCHEMA,
        ]
    )


def state_schema(rows: StructType, limiter: Limiter) -> StructType:
    """Return the output schema of :func:`compute_closing_state` for the given input schema."""
    return (
        StructType([rows[key] for key in limiter.keys])
        .add("grants", LongType())
        .add("recent_grants_ms", ArrayType(LongType()))
        .add("latest_arrival_ms", LongType())
        .add("idle_from_ms", LongType())
    )
