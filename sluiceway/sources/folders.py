"""Immutable, write-once Parquet directories on shared storage.

A job writes each output to a hidden staging directory, adds a commit marker with the file count,
and renames the directory. A rerun skips outputs that are already committed, which is enough to give
batch loads and streams exactly-once semantics. Where renames are not atomic, as on object stores,
a crash can leave partial output; the marker's file count detects this and the output is rewritten.
"""

from __future__ import annotations

import json
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from sluiceway.session import run_concurrently

# Cap row groups: each is read by one task, and would otherwise hold millions of these narrow rows.
PARQUET_OPTIONS = {"parquet.block.row.count.limit": 131_072}
# By default, the file source ignores files more than a week older than the latest one it has seen.
STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "1000000d"}

_COMMIT_MARKER = "_COMMIT"


@dataclass(frozen=True)
class Folder:
    """A directory on any Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def _absolute(self):
        return self._file_system.makeQualified(self._location)

    @property
    def name(self) -> str:
        """The final path component."""
        return self._location.getName()

    @property
    def parent(self) -> Folder:
        """The parent directory."""
        return Folder(self.spark, self._absolute.getParent().toString())

    def contains(self, other: Folder) -> bool:
        """Return whether ``other`` is this directory or one of its descendants."""
        return f"{other._absolute.toString()}/".startswith(
            f"{self._absolute.toString()}/"
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._location)

    def size_in_bytes(self) -> int:
        """Return the total size of the files under this path."""
        return self._file_system.getContentSummary(self._location).getLength()

    def create(self) -> Folder:
        """Create the directory if it does not exist, and return it."""
        self._file_system.mkdirs(self._location)
        return self

    def move_to(self, target: Folder) -> None:
        """Move the directory to ``target`` with a single rename."""
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def part(self, column: str, value: object) -> Folder:
        """Return the Hive-style partition directory ``column=value``."""
        return self / f"{column}={value}"

    def names(self) -> list[str]:
        """List the names of the files and directories directly under this path."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._location)
        ]

    def part_values(self, column: str) -> list[str]:
        """List the partition values of ``column``."""
        pairs = (name.partition("=") for name in self.names())
        return [value for name, _, value in pairs if name == column]

    def part_numbers(self, column: str) -> list[int]:
        """List the values of an integer partition column in ascending order."""
        return sorted(map(int, self.part_values(column)))

    def published_numbers(self, column: str) -> list[int]:
        """List sequentially committed partition numbers, omitting the last if it is incomplete."""
        numbers = self.part_numbers(column)
        is_complete = not numbers or self.part(column, numbers[-1]).is_published()
        return numbers if is_complete else numbers[:-1]

    def published_in_a_row(self, column: str) -> int:
        """Count consecutive committed partitions from 0 by exponential search, without listing."""

        def is_missing(number: int) -> bool:
            return not self.part(column, number).is_published()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, upper_bound // 2, key=is_missing)

    def next_part(self, column: str) -> Folder:
        """Return the partition directory that follows the last committed one."""
        return self.part(column, max(self.published_numbers(column), default=-1) + 1)

    def read(self, schema: StructType | str) -> DataFrame:
        """Read exactly the schema's columns. A missing directory gives an empty DataFrame."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        paths = [self.path] if self.exists() else []
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def read_stream(self, schema: StructType | str) -> DataFrame:
        """Stream existing and new files recursively, regardless of file age."""
        return (
            self.spark.readStream.schema(schema)
            .options(**STREAM_OPTIONS)
            .parquet(self.path)
        )

    def publish(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        notes: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Write and commit the rows unless already committed, and return the stored data.

        ``notes`` holds small metadata values saved in the commit marker. Aggregate columns among
        them are computed as observed metrics during the write, which avoids an extra pass.
        """
        if not self.is_published():
            notes, observation, staging = (
                dict(notes or {}),
                Observation(),
                self._aside("draft"),
            )
            metrics = [
                expr.alias(name)
                for name, expr in notes.items()
                if isinstance(expr, Column)
            ]
            writer = (rows.observe(observation, *metrics) if metrics else rows).write
            writer.options(**PARQUET_OPTIONS).partitionBy(*partition_by).parquet(
                staging.path
            )
            self._commit(staging, notes | observation.get if metrics else notes)
        return self.read(rows.schema)

    def publish_notes(self, notes: Mapping[str, object]) -> None:
        """Write a metadata-only commit unless the directory is already committed."""
        if not self.is_published():
            self._commit(self._aside("draft").create(), notes)

    def is_published(self) -> bool:
        """Return whether the directory is committed and all its files are present."""
        return self.notes() is not None

    def notes(self) -> dict | None:
        """Return the commit metadata, or None if the commit is missing or incomplete."""
        marker = (self / _COMMIT_MARKER)._location
        if not self._file_system.exists(marker):
            return None
        with closing(self._file_system.open(marker)) as stream:
            commit = json.loads(stream.readAllBytes())
        return commit["notes"] if commit["files"] == self._file_count() else None

    def _commit(self, staging: Folder, notes: Mapping[str, object]) -> None:
        commit = json.dumps({"files": staging._file_count() + 1, "notes": notes})
        with closing(
            self._file_system.create((staging / _COMMIT_MARKER)._location)
        ) as stream:
            stream.writeBytes(commit)
        if self.exists():
            # Only an interrupted rename leaves both the target and an earlier staging directory.
            staging_names = [
                name
                for name in self.parent.names()
                if name.startswith(self._tag("draft"))
            ]
            if staging_names == [staging.name] or self.is_published():
                OwnedFolder(self.spark, staging.path).remove()
                raise FileExistsError(f"{self.path} holds other files")
            self.move_to(self._aside("incomplete"))
        staging.move_to(self)

    def _aside(self, label: str) -> Folder:
        """Return a unique hidden sibling path that Spark's readers ignore."""
        return self.parent / f"{self._tag(label)}{uuid.uuid4().hex}"

    def _tag(self, label: str) -> str:
        return f"_{label}-{zlib.crc32(self.name.encode()):08x}-"

    def _file_count(self) -> int:
        return self._file_system.getContentSummary(self._location).getFileCount()


class OwnedFolder(Folder):
    """A directory created by the current run, the only kind the run is allowed to delete."""

    @classmethod
    def within(cls, parent: Folder, prefix: str) -> OwnedFolder:
        """Create a uniquely named directory under ``parent``."""
        folder = cls(parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").path)
        folder.create()
        return folder

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._file_system.deleteOnExit(self._location)


def read_folders(
    spark: SparkSession, folders: Iterable[Folder], schema: StructType | str
) -> DataFrame:
    """Read several unpartitioned directories into one DataFrame."""
    return spark.read.schema(schema).parquet(*(folder.path for folder in folders))


def publish_all(tables: Mapping[Folder, DataFrame]) -> None:
    """Write and commit independent tables as concurrent Spark jobs."""
    spark = next(iter(tables)).spark
    run_concurrently(
        spark, *(partial(folder.publish, df) for folder, df in tables.items())
    )


class VersionedTable:
    """A keyed table stored as numbered versions, where the latest version is current.

    Each version is either a full snapshot or a delta against the previous version. ``merge``
    reduces a snapshot and its deltas to one row per key. If ``keep`` is set, versions written by
    this instance are deleted once the latest ``keep`` versions no longer depend on them.
    Pre-existing versions are never deleted.
    """

    # Compact into a new full snapshot after this many deltas.
    MAX_LAYERS = 8

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        keep: int | None = None,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self._folder = folder
        self._schema = schema
        self._keep = keep
        self._merge = merge
        self._written: dict[int, list[int]] = {}

    def folder(self, version: int) -> Folder:
        """Return the directory of a version."""
        return self._folder.part("version", version)

    def numbers(self) -> list[int]:
        """List the committed version numbers, oldest first."""
        return self._folder.published_numbers("version")

    def read(self, version: int) -> DataFrame:
        """Read a version, or return an empty DataFrame if it does not exist."""
        layers = self._layers(version)
        df = read_folders(self._folder.spark, map(self.folder, layers), self._schema)
        return self._merge(df) if len(layers) > 1 else df

    def current(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if none is committed."""
        return self.read(max(self.numbers(), default=0))

    def before(self, version: int) -> DataFrame | None:
        """Read the latest version before ``version``, or return None if there is none."""
        previous_version = self._number_before(version)
        return None if previous_version is None else self.read(previous_version)

    def notes_before(self, version: int) -> dict:
        """Return the metadata of the latest version before ``version``, or an empty dict."""
        previous_version = self._number_before(version)
        return {} if previous_version is None else self.folder(previous_version).notes()

    def publish(self, version: int, rows: DataFrame, **notes: object) -> None:
        """Write a version as a full snapshot unless it already exists."""
        self._store(version, rows, notes | {"layers": [version]})

    def publish_changes(
        self, version: int, changes_df: DataFrame, **notes: object
    ) -> None:
        """Write a version as a delta unless it already exists, compacting when needed."""
        base_layers = self.notes_before(version).get("layers", [])
        if len(base_layers) <= self.MAX_LAYERS:
            self._store(
                version, changes_df, notes | {"layers": [*base_layers, version]}
            )
        else:
            base_df = read_folders(
                self._folder.spark, map(self.folder, base_layers), self._schema
            )
            self.publish(version, self._merge(base_df.unionByName(changes_df)), **notes)

    def superseded(self) -> list[Folder]:
        """List versions from earlier runs that are safe to delete under the ``keep`` retention."""
        versions = self.numbers()
        retained = set().union(*map(self._layers, versions[-(self._keep or 0) :]))
        return [self.folder(version) for version in versions if version not in retained]

    def _number_before(self, version: int) -> int | None:
        return max(
            (existing for existing in self.numbers() if existing < version),
            default=None,
        )

    def _layers(self, version: int) -> list[int]:
        return (self.folder(version).notes() or {}).get("layers", [])

    def _store(self, version: int, rows: DataFrame, notes: dict) -> None:
        if self.folder(version).is_published():
            return
        self.folder(version).publish(rows, notes=notes)
        self._written[version] = notes["layers"]
        retained = set().union(*list(self._written.values())[-(self._keep or 0) :])
        for expired_version in self._written.keys() - retained:
            OwnedFolder(self._folder.spark, self.folder(expired_version).path).remove()
            del self._written[expired_version]
