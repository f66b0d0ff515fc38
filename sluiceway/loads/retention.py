"""Decision log retention: keep recent days in full and roll older ones up into daily summaries."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.times import utc_date
from sluiceway.sources.folders import Folder, OwnedFolder, read_folders

_DECISION_LOG_SCHEMA = """
    event_date DATE, quota_type STRING, client_id STRING, event STRING, request_id BIGINT,
    events BIGINT, first_ms BIGINT, last_ms BIGINT, source_cluster STRING, level STRING,
    message STRING
"""


class _FileGroup(NamedTuple):
    """One day's files from a single write. ``form`` is ``appended``, ``merged`` or ``summed``."""

    write: str
    day: str
    form: str


class DecisionLog:
    """Decisions partitioned by UTC date. ``events`` is the number of decisions a row represents.

    Each change writes new data files, then atomically commits a manifest listing the table's files.
    Readers always see a consistent snapshot, and an interrupted change has no effect. Concurrent
    writers are not supported.
    """

    def __init__(self, folder: Folder) -> None:
        self._data = folder / "data"
        self._lists = folder / "contents"
        self._own: dict[str, OwnedFolder] = {}

    def append(self, load_id: int, decisions: DataFrame) -> None:
        """Append logged decisions. Load IDs must increase, and a repeated load is skipped."""
        manifest = self._contents()
        if manifest["last_load"] is not None and load_id <= manifest["last_load"]:
            return
        df = decisions.withColumns(
            {
                "event_date": utc_date("event_ms"),
                "events": F.lit(1).cast("long"),
                "first_ms": F.col("event_ms"),
                "last_ms": F.col("event_ms"),
            }
        )
        new_groups, latest_day = self._write(df, lambda _: "appended")
        days = filter(None, (manifest["today"], latest_day))
        self._commit(
            [*self._pieces(), *new_groups],
            last_load=load_id,
            today=max(days, default=None),
        )

    def maintain(self, days_kept: int = 7) -> None:
        """Compact recent partitions and roll older ones up by client and event.

        Retention is measured from the latest arrival. Partitions already processed are skipped.
        """
        if days_kept < 0:
            raise ValueError(f"cannot keep {days_kept} days")
        file_groups = self._pieces()
        latest_day = self._contents()["today"]
        cutoff = (
            date.fromisoformat(latest_day) - timedelta(days_kept)
            if latest_day
            else date.min
        )

        def get_form(day: str) -> str:
            return "summed" if date.fromisoformat(day) <= cutoff else "merged"

        stale_days = {
            group.day
            for group in file_groups
            if group.form not in (get_form(group.day), "summed")
        }
        if not stale_days:
            return
        df = self._read(group for group in file_groups if group.day in stale_days)
        is_expired = F.col("event_date") <= F.lit(cutoff.isoformat()).cast("date")
        summaries = (
            df.where(is_expired)
            .groupBy("event_date", "quota_type", "client_id", "event")
            .agg(
                F.sum("events").alias("events"),
                F.min("first_ms").alias("first_ms"),
                F.max("last_ms").alias("last_ms"),
            )
        )
        retained = df.where(~is_expired).unionByName(
            summaries, allowMissingColumns=True
        )
        # Rebalance so small partitions get one file and large ones split into evenly sized files.
        new_groups, _ = self._write(retained.hint("rebalance", "event_date"), get_form)
        self._commit(
            [
                *(group for group in file_groups if group.day not in stale_days),
                *new_groups,
            ]
        )

    def read(self) -> DataFrame:
        """Return the current table. Summaries have no ``request_id``, cluster, level or message."""
        return self._read(self._pieces())

    def clear_replaced(self) -> list[str]:
        """Delete this instance's unreferenced writes. Call only once no reader needs them.

        Returns the paths of unreferenced writes from earlier runs, which are not deleted.
        """
        unreferenced = set(self._data.names()) - {
            group.write for group in self._pieces()
        }
        for name in unreferenced & self._own.keys():
            self._own[name].remove()
        return [
            (self._data / name).path for name in sorted(unreferenced - self._own.keys())
        ]

    def _contents(self) -> dict:
        latest_version = self._lists.part(
            "version", self._lists.published_in_a_row("version") - 1
        )
        return latest_version.notes() or {
            "pieces": [],
            "last_load": None,
            "today": None,
        }

    def _pieces(self) -> list[_FileGroup]:
        return [_FileGroup(*fields) for fields in self._contents()["pieces"]]

    def _commit(self, file_groups: list[_FileGroup], **updates: object) -> None:
        next_version = self._lists.part(
            "version", self._lists.published_in_a_row("version")
        )
        next_version.publish_notes(self._contents() | updates | {"pieces": file_groups})

    def _write(
        self, df: DataFrame, get_form: Callable[[str], str]
    ) -> tuple[list[_FileGroup], str | None]:
        """Write rows to a new folder and return their file groups and latest arrival date."""
        folder = OwnedFolder.within(self._data, "write")
        self._own[folder.name] = folder
        day = F.col("event_date").cast("string")
        output = folder / "rows"
        arrival_day = F.when(F.col("event") != "granted", day)
        metadata = {"days": F.collect_set(day), "today": F.max(arrival_day)}
        output.publish(
            df.select(output.read(_DECISION_LOG_SCHEMA).columns),
            ["event_date"],
            metadata,
        )
        metadata = output.notes()
        return [
            _FileGroup(folder.name, day, get_form(day)) for day in metadata["days"]
        ], metadata["today"]

    def _read(self, file_groups: Iterable[_FileGroup]) -> DataFrame:
        days_by_write: dict[str, list[str]] = defaultdict(list)
        for group in file_groups:
            days_by_write[group.write].append(group.day)
        day = F.col("event_date").cast("string")
        dfs = (
            (self._data / w / "rows")
            .read(_DECISION_LOG_SCHEMA)
            .where(day.isin(days_by_write[w]))
            for w in days_by_write
        )
        return reduce(
            DataFrame.unionByName,
            dfs,
            read_folders(self._data.spark, [], _DECISION_LOG_SCHEMA),
        )
