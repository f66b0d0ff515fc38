"""Ingest source records, deduplicate them and split them into batches of bounded size."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.times import HOUR_MS, MINUTE_MS, floor_div, floor_to
from sluiceway.operators.slices import running_sum, with_running_aggregates
from sluiceway.service.envelopes import RECORD_ID_COLUMNS
from sluiceway.sources.folders import Folder, read_folders
from sluiceway.sources.scratch import scratch_folder

TimeRange = tuple[int, int]


class DeduplicatingIngestor:
    """Stores each delivery from a source and yields its new records as numbered batches.

    A duplicate has the same timestamp as its original, however late it arrives. Each delivery is
    therefore indexed by the hours it covers, and deduplicated only against deliveries whose indexed
    time ranges overlap its own minutes. Ingestion and restart costs do not grow with history.

    Args:
        folder: Directory for the ``records`` table and its index.
        order: Sort columns used to split an oversized delivery.
        max_records: Maximum records per batch, regardless of file layout or timestamp ties.
        deduplicate: Whether to drop records redelivered from an earlier delivery.
    """

    def __init__(
        self, folder: Folder, order: Sequence[str], max_records: int, deduplicate: bool
    ) -> None:
        if max_records < 1:
            raise ValueError(
                f"a batch must hold at least one record, not {max_records}"
            )
        self._records = folder / "records"
        self._index = folder / "records_by_hour"
        self._order = order
        self._max_records = max_records
        self._has_copies = deduplicate

    def batches(
        self, delivery_id: int, df: DataFrame
    ) -> Iterator[tuple[int, DataFrame]]:
        """Yield numbered batches, identical on retry. ``df`` needs a ``recorded_us`` column."""
        previous_metadata = self._part(delivery_id - 1).notes()
        plan = {
            "first_batch": _numbers(previous_metadata).stop if previous_metadata else 0,
            "size": self._max_records,
        }
        df = self._part(delivery_id).publish(df, notes=plan | _build_batch_metrics())
        metadata = self._part(delivery_id).notes()
        if self._has_copies:
            df = self._unseen(delivery_id, df, metadata)
        batch_ids = _numbers(metadata)
        if len(batch_ids) == 1:
            yield batch_ids.start, df
            return
        numbered_df = with_running_aggregates(
            df, [], self._order, {"place": running_sum(F.lit(1))}
        )
        batch_id_expr = (
            floor_div(F.col("place") - 1, metadata["size"]) + batch_ids.start
        )
        batches_dir = scratch_folder(df.sparkSession, "intake") / "batches"
        batches_dir.publish(
            numbered_df.withColumn("batch", batch_id_expr), partition_by=["batch"]
        )
        for batch_id in batch_ids:
            yield batch_id, batches_dir.part("batch", batch_id).read(df.schema)

    def _part(self, delivery_id: int) -> Folder:
        return self._records.part("delivery", delivery_id)

    def _unseen(self, delivery_id: int, df: DataFrame, metrics: dict) -> DataFrame:
        """Deduplicate against earlier deliveries and index the remaining records' time ranges."""
        spark = df.sparkSession
        if overlapping_ids := {
            other for other in self._overlapping(metrics) if other < delivery_id
        }:
            existing_df = read_folders(
                spark, map(self._part, overlapping_ids), df.schema
            )
            new_df = df.join(existing_df, list(RECORD_ID_COLUMNS), "anti").select(
                df.columns
            )
            scratch_dir = scratch_folder(spark, "intake") / "unseen"
            df = scratch_dir.publish(new_df, notes=_build_batch_metrics())
            metrics = scratch_dir.notes()
        for hour, time_ranges in _group_time_ranges_by_hour(metrics).items():
            entry = f"{delivery_id},{time_ranges[0][0]},{time_ranges[-1][1]}"
            self._index.part("hour", hour).part("delivery", entry).create()
        return df

    def _overlapping(self, metrics: dict) -> Iterator[int]:
        for hour, time_ranges in _group_time_ranges_by_hour(metrics).items():
            for entry in self._index.part("hour", hour).part_values("delivery"):
                delivery_id, first_ms, last_ms = map(int, entry.split(","))
                if any(
                    start <= last_ms and first_ms <= end for start, end in time_ranges
                ):
                    yield delivery_id


def _build_batch_metrics() -> dict[str, Column]:
    recorded_ms = floor_div("recorded_us", 1000)
    return {
        "records": F.count("*"),
        "first_ms": F.min(recorded_ms),
        "last_ms": F.max(recorded_ms),
        "minutes": F.collect_set(floor_to(recorded_ms, MINUTE_MS)),
    }


def _numbers(metadata: dict) -> range:
    """Return the batch IDs assigned to a delivery."""
    num_batches = max(-(-metadata["records"] // metadata["size"]), 1)
    return range(metadata["first_batch"], metadata["first_batch"] + num_batches)


def _group_time_ranges_by_hour(metrics: dict) -> dict[int, list[TimeRange]]:
    """Map each hour to ascending, inclusive millisecond ranges, one per minute with records."""
    ranges_by_hour = defaultdict(list)
    for minute in sorted(metrics["minutes"]):
        bounds = max(minute, metrics["first_ms"]), min(
            minute + MINUTE_MS - 1, metrics["last_ms"]
        )
        ranges_by_hour[minute // HOUR_MS].append(bounds)
    return ranges_by_hour
