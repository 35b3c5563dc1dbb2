"""Helpers for metadata files and directories on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import posixpath
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def generate_unique_name(prefix: str) -> str:
    """Return a unique file or directory name by appending a UUID to ``prefix``."""
    return f"{prefix}-{uuid4().hex}"


class HadoopFileSystem:
    """Hadoop FileSystem wrapper for metadata operations. Not used to read or write table data."""

    def __init__(self, spark: SparkSession):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def resolve(self, path: str):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self.resolve(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()

    def names(self, directory: str) -> list[str]:
        """List sorted entry names, except those Spark hides. Empty if the directory is missing."""
        fs, hadoop_path = self.resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def states(self, path: str) -> list[tuple[str, int, int]]:
        """Return sorted (path, size, modification time) tuples for files at or under ``path``."""
        fs, hadoop_path = self.resolve(path)
        file_stats = []
        for status in fs.globStatus(hadoop_path) or ():
            file_stats += self._states(fs, status)
        return sorted(file_stats)

    def _states(self, fs, status) -> list[tuple[str, int, int]]:
        if status.isFile():
            return [
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            ]
        entries = fs.listStatus(status.getPath())
        return [file_stat for entry in entries for file_stat in self._states(fs, entry)]

    def reveal(self, temp_path: str, path: str) -> None:
        """Atomically rename a completed file or directory to its final path. Never overwrites."""
        fs, hadoop_path = self.resolve(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        if not fs.rename(self._path_class(temp_path), hadoop_path):
            raise OSError(f"could not rename {temp_path} to {path}")

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a text file. Fails if it already exists."""
        temp_path = posixpath.join(
            posixpath.dirname(path), generate_unique_name("_unfinished")
        )
        fs, hadoop_path = self.resolve(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.reveal(temp_path, path)

    def create_json(self, path: str, content: Any) -> None:
        self.create_text(path, json.dumps(content, indent=1))

    def read_json(self, path: str) -> Any:
        fs, hadoop_path = self.resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()


class TemporaryFolder:
    """A new directory under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = posixpath.join(parent, generate_unique_name("scratch"))
        self._system, self._own_folder = HadoopFileSystem(spark).resolve(self.path)
        self._system.mkdirs(self._own_folder)
        self._system.deleteOnExit(self._own_folder)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._own_folder)
        self._system.delete(self._own_folder, True)
