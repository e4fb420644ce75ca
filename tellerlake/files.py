"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop file system. All paths are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path(location)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, sorted."""
        return [self._relative(status, pattern) for status in self._matches(pattern)]

    def find_last(self, pattern: str) -> str | None:
        """Return the last path in sort order that matches a glob pattern, or None."""
        statuses = self._matches(pattern)
        return (
            self._relative(statuses[len(statuses) - 1], pattern) if statuses else None
        )

    def has(self, path: str) -> bool:
        """Return whether a path exists."""
        return self._files.exists(self._path(self._root, path))

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._path(self._root, path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file, raising ``FileExistsError`` if it already exists.

        Concurrent writers are only safe on file systems where rename refuses to overwrite, such
        as HDFS. Object stores and local file systems don't guarantee this.
        """
        target_path = self._path(self._root, path)
        temp_path = self._path(target_path.getParent(), f"draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a temporary subdirectory, yield its path, and delete it on exit."""
        temp_dir = self._path(self._root, f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._files.delete(temp_dir, True)

    def _matches(self, pattern: str):
        return self._files.globStatus(self._path(self._root, pattern)) or []

    @staticmethod
    def _relative(status, pattern: str) -> str:
        depth = pattern.count("/") + 1
        return "/".join(status.getPath().toString().split("/")[-depth:])
