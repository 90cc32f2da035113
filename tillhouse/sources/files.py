"""File utilities for any file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A local, HDFS or object-store directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob, or ``[]`` if the directory is missing."""
        matches = self._fs.globStatus(self._new_path(self._path, pattern))
        return [entry.getPath().getName() for entry in matches or ()]

    def has(self, name: str) -> bool:
        return self._fs.exists(self._new_path(self._path, name))

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically, without overwriting an existing one."""
        with self.drafting(name) as temp_path:
            stream = self._fs.create(self._new_path(temp_path), False)
            try:
                stream.write(bytearray(text.encode()))
            finally:
                stream.close()

    @contextmanager
    def drafting(self, name: str) -> Iterator[str]:
        """Yield a hidden temporary path to write to, then rename it to ``name`` on success."""
        target_path = self._new_path(self._path, name)
        temp_path = self._new_path(self._path, f".{name}.{uuid.uuid4().hex}")
        yield temp_path.toString()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())

    def remove(self) -> None:
        """Recursively delete a scratch directory that this application created."""
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Mark a scratch directory that this application created for deletion on exit."""
        self._fs.deleteOnExit(self._path)
