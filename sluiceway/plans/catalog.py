"""Registry of all predefined jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sluiceway.plans import (
    auditing,
    granting,
    intake,
    loading,
    planning,
    reporting,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    name: member
    for module in (intake, granting, loading, streams, reporting, auditing, planning)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
