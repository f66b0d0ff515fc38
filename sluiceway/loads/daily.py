"""A grants table loaded incrementally by UTC day, with backlog carried over between days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, StructField, StructType

from sluiceway.functions.times import DAY_MS, utc_date
from sluiceway.loads.ledger import GrantLedger
from sluiceway.rules import DEFAULT_RULES, Rules
from sluiceway.service.admission import admit_requests
from sluiceway.service.grants import CLIENT_LIMITER
from sluiceway.sources.folders import Folder
from sluiceway.sources.schemas import QUOTA_REQUESTS_SCHEMA

DAY_COLUMN = "arrival_date"


def write_partitioned_by_day(requests: DataFrame, log: Folder) -> None:
    """Write a request log partitioned by arrival date, the layout that daily loads expect."""
    dated_requests = requests.withColumn(DAY_COLUMN, utc_date("arrival_ms"))
    log.publish(dated_requests, partition_by=[DAY_COLUMN])


class DailyGrants:
    """Grants partitioned by arrival date, equivalent to a full recompute over all loaded days.

    Args:
        log: The request log, partitioned by ``arrival_date``.
        output: The output folder for grants and end-of-day limiter state.
        rules: The limits to apply.
    """

    def __init__(
        self, log: Folder, output: Folder, rules: Rules = DEFAULT_RULES
    ) -> None:
        self._log = log
        self._rules = rules
        self._ledger = GrantLedger(
            output, CLIENT_LIMITER, self._admitted(date.min).schema, DAY_COLUMN
        )

    def load(self, day: date) -> None:
        """Grant one day's requests, resuming from the prior state. Days must be loaded in order."""
        finished_days = self._finished_days()
        if day in finished_days:
            return
        started_days = _list_partition_dates(self._ledger.table)
        if any(
            other > day or (other < day and other not in finished_days)
            for other in started_days
        ):
            raise ValueError(
                f"cannot load {day}: a later day is loaded or an earlier unfinished"
            )
        grants = self._ledger.grant(
            _date_to_version(day), self._admitted(day), part_value=day
        )
        next_midnight_ms = ((day - date(1970, 1, 1)).days + 1) * DAY_MS
        self._ledger.close(_date_to_version(day), grants, horizon=next_midnight_ms)

    def catch_up(self, through: date = date.max) -> None:
        """Load all pending days up to and including ``through``, the log's last complete day."""
        for day in sorted(_list_partition_dates(self._log) - self._finished_days()):
            if day <= through:
                self.load(day)

    def read(self) -> DataFrame:
        """Return the grants table, including the ``arrival_date`` partition column."""
        schema = StructType([*self._ledger.schema, StructField(DAY_COLUMN, DateType())])
        return self._ledger.table.read(schema)

    def _admitted(self, day: date) -> DataFrame:
        requests = self._log.part(DAY_COLUMN, day).read(QUOTA_REQUESTS_SCHEMA)
        return admit_requests(requests, self._rules).drop(
            "request_key", "expires_at_ms", "landed_ms"
        )

    def _finished_days(self) -> set[date]:
        return {
            date.fromisoformat(f"{version:08}")
            for version in self._ledger.state.numbers()
        }


def _list_partition_dates(table: Folder) -> set[date]:
    return set(map(date.fromisoformat, table.part_values(DAY_COLUMN)))


def _date_to_version(day: date) -> int:
    return day.year * 10_000 + day.month * 100 + day.day
