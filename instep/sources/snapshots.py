"""Versioned Parquet tables with atomic commits.

Parquet cannot be updated in place, and overwriting a directory that a job also reads loses data.
Each write therefore goes to a new directory, and a manifest file lists the directories in the
next version::

    <table>/data/write=<id>/[<column>=<value>/]part-*.parquet
    <table>/versions/0000000001.json

Readers use the latest manifest, so they never see a partial write. Older versions remain
readable because files are never modified or deleted.
"""

from __future__ import annotations

import dataclasses
import posixpath
from bisect import bisect_left
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from instep.sources.files import HadoopFileSystem, generate_unique_name
from instep.sources.scratch import write_parquet
from instep.sources.tables import create_empty_df

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentPublishError(RuntimeError):
    """Another writer published a version after this writer read the table."""


class SnapshotTable:
    """A versioned table at ``path``, optionally partitioned by one column.

    ``schema`` is needed only to read the table as empty before anything is published.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        schema: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.files = HadoopFileSystem(spark)
        self.data_folder = posixpath.join(path, "data")
        self._schema = schema

    def version_file(self, version: int) -> str:
        return posixpath.join(self.path, "versions", f"{version:010d}.json")

    def at(self, version: int) -> Snapshot:
        """Return the snapshot at ``version``. Version 0 is the table before the first publish."""
        if version == 0:
            return Snapshot(self, 0, self._schema, self.partition_by)
        return Snapshot(
            self, version, **self.files.read_json(self.version_file(version))
        )

    def head(self) -> Snapshot:
        """Return the latest snapshot. Uses exponential search, since versions are contiguous."""

        def is_missing(version: int) -> bool:
            return not self.files.exists(self.version_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return self.at(
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def history(self) -> Iterator[Snapshot]:
        """Iterate over the published snapshots, newest first."""
        return (self.at(version) for version in range(self.head().version, 0, -1))

    def read(self) -> DataFrame:
        return self.head().read()

    def superseded_folders(self, versions_to_keep: int) -> list[str]:
        """List data directories referenced only by expired versions, for retention cleanup."""
        history = list(self.history())
        retained = history[: max(versions_to_keep, 1)]
        expired = history[max(versions_to_keep, 1) :]
        unused = {f for s in expired for f in s.folders} - {
            f for s in retained for f in s.folders
        }
        return [posixpath.join(self.data_folder, folder) for folder in sorted(unused)]


@dataclass(frozen=True)
class Snapshot:
    """One version of a table.

    ``notes`` holds job progress, such as a high-water mark or batch ID. It carries over between
    versions and is committed atomically with the data. ``origin`` records the version's provenance.
    ``written`` is false until the first data write, even an empty one; notes alone do not set it.
    """

    table: SnapshotTable
    version: int
    schema: str | None
    partition_by: str | None
    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)
    origin: dict[str, Any] = field(default_factory=dict)
    written: bool = False

    def read(self, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read this snapshot. If ``partitions`` is given, prune all others before listing files."""
        folders = self.folders if partitions is None else self._folders_of(partitions)
        return self._read_folders(folders)

    def _read_folders(self, folders: list[str]) -> DataFrame:
        if self.schema is None:
            raise FileNotFoundError(f"nothing is published at {self.table.path}")
        spark = self.table.spark
        root = self.table.data_folder
        if not folders:
            return create_empty_df(spark, self.schema)
        schema = StructType.fromDDL(self.schema)
        # Spark escapes every glob character in directory names except the closing brace.
        paths = [posixpath.join(root, folder.replace("}", r"\}")) for folder in folders]
        reader = spark.read.schema(schema).option("basePath", root)
        return reader.parquet(*paths).select(*schema.names)

    def read_or(self, default_df: DataFrame) -> DataFrame:
        """Read this snapshot, or return ``default_df`` if the table has never been written."""
        return self.read() if self.written else default_df

    def partitions(self) -> set[str]:
        """Return the values of the non-empty partitions."""
        return {_parse_partition_value(folder) for folder in self.folders}

    def partitions_of(self, df: DataFrame) -> list[Any]:
        """Return the distinct values of this table's partition column in ``df``."""
        return collect_partition_values(df, self.partition_by)

    def partitions_changed_since(self, earlier: Snapshot) -> list[str]:
        """Return the partitions whose files have changed since an earlier snapshot."""
        return sorted(
            {
                _parse_partition_value(f)
                for f in set(self.folders) ^ set(earlier.folders)
            }
        )

    def replace(self, df: DataFrame) -> StagedSnapshot:
        """Stage a new version that replaces all rows with ``df``."""
        return self._write(df, [], self.table.partition_by or self.partition_by)

    def append(self, df: DataFrame, absorbing: int = 0) -> StagedSnapshot:
        """Stage a new version that appends ``df`` to the existing rows.

        The newest ``absorbing`` directories are compacted with it into fewer, larger files.
        """
        retained_folders = self.folders[: max(len(self.folders) - absorbing, 0)]
        if folders_to_compact := self.folders[len(retained_folders) :]:
            df = (
                self._read_folders(folders_to_compact).unionByName(df).hint("rebalance")
            )
        return self._write(df, retained_folders, self.partition_by)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[Any]
    ) -> StagedSnapshot:
        """Stage a new version that replaces ``partitions`` with ``df``, reusing all other files."""
        replaced_folders = set(self._folders_of(partitions))
        retained_folders = [
            folder for folder in self.folders if folder not in replaced_folders
        ]
        return self._write(df, retained_folders, self.partition_by)

    def unchanged(self) -> StagedSnapshot:
        """Stage a new version with the same data, for a metadata-only commit."""
        return self._next()

    def recover(self, layout: dict[str, Any]) -> StagedSnapshot | None:
        """Restage a :meth:`StagedSnapshot.layout`, or return ``None`` if a directory is missing."""
        paths = (
            posixpath.join(self.table.data_folder, folder)
            for folder in layout["folders"]
        )
        return (
            self._next(**layout) if all(map(self.table.files.exists, paths)) else None
        )

    def _folders_of(self, partitions: Collection[Any]) -> list[str]:
        if self.partition_by is None:
            raise ValueError(f"{self.table.path} is not partitioned")
        partition_values = {
            _NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) in partition_values
        ]

    def _write(
        self, df: DataFrame, retained_folders: list[str], partition_by: str | None
    ) -> StagedSnapshot:
        name = "write=" + generate_unique_name(f"v{self.version + 1}")
        path = posixpath.join(self.table.data_folder, name)
        write_parquet(df, path, partition_by, compact=True)
        new_folders = [name]
        if partition_by:
            new_folders = [
                posixpath.join(name, partition)
                for partition in self.table.files.names(path)
            ]
        return self._next(
            schema=df.schema.toNullable().toDDL(),
            partition_by=partition_by,
            folders=retained_folders + new_folders,
            written=True,
        )

    def _next(self, **changes: Any) -> StagedSnapshot:
        return StagedSnapshot(
            dataclasses.replace(self, version=self.version + 1, **changes)
        )


@dataclass(frozen=True)
class StagedSnapshot:
    """An uncommitted version whose files are written but not yet visible to readers."""

    snapshot: Snapshot

    def read(self) -> DataFrame:
        """Read the staged rows for validation before publishing."""
        return self.snapshot.read()

    def layout(self) -> dict[str, Any]:
        """Return the metadata another process needs to publish these files."""
        layout_fields = ("schema", "partition_by", "folders", "written")
        return {name: getattr(self.snapshot, name) for name in layout_fields}

    def with_notes_of(self, other: Snapshot) -> StagedSnapshot:
        """Return a copy that inherits ``notes`` from ``other`` instead of the previous version."""
        return StagedSnapshot(dataclasses.replace(self.snapshot, notes=other.notes))

    def publish(self, origin: dict[str, Any] | None = None, **notes: Any) -> Snapshot:
        """Commit this version. Fails if another writer has published since the table was read."""
        snapshot = dataclasses.replace(
            self.snapshot, notes={**self.snapshot.notes, **notes}, origin=origin or {}
        )
        table = snapshot.table
        manifest_fields = (
            "schema",
            "partition_by",
            "folders",
            "notes",
            "origin",
            "written",
        )
        try:
            table.files.create_json(
                table.version_file(snapshot.version),
                {name: getattr(snapshot, name) for name in manifest_fields},
            )
        except FileExistsError as error:
            raise ConcurrentPublishError(
                f"version {snapshot.version} of {table.path} was published by another writer"
            ) from error
        return snapshot


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])


def collect_partition_values(df: DataFrame, column: str) -> list[Any]:
    """Collect distinct partition values to the driver. The table's manifest lists each of them."""
    return [row[0] for row in df.select(column).distinct().collect()]
