"""Utilities for small metadata files stored on the same file system as the data."""

import json
from uuid import uuid4

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already committed the next journal entry."""


class Folder:
    """A folder on any file system that Spark can access with the session's credentials.

    PySpark has no file API of its own, so all Hadoop FileSystem calls are centralized here.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path(location)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme even if ``location`` omitted it."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with the given name."""
        return self._files.exists(self._path(self._root, name))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> bool:
        """Create a file atomically. Return False if it already exists."""
        temp_path = self._path(self._root, f".{uuid4().hex}")
        target_path = self._path(self._root, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        )


class TemporaryFolder(Folder):
    """A new folder under ``parent`` that is deleted by ``remove`` or on application exit.

    These folders are the only paths this library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent.rstrip('/')}/farehouse-{uuid4().hex}"
        super().__init__(spark, self.location)
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)


class Journal:
    """An append-only log of JSON entries numbered from 1. The latest entry is the current state."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._folder = Folder(spark, location)
        self.length = self._find_length()

    def last(self) -> dict:
        """Return the latest entry, or an empty dict if there is none."""
        return (
            json.loads(self._folder.read_text(self._name(self.length)))
            if self.length
            else {}
        )

    def add(self, entry: dict) -> None:
        """Append an entry, or raise if another writer has appended since this journal was opened."""
        if not self._folder.create(
            self._name(self.length + 1), json.dumps(entry).encode()
        ):
            raise ConcurrentWriteError(f"{self.location} was changed by another writer")
        self.length += 1

    @staticmethod
    def _name(entry_number: int) -> str:
        return f"{entry_number:010d}.json"

    def _find_length(self) -> int:
        """Count entries by exponential search. Numbering is contiguous, so no full listing is needed."""
        length, step = 0, 1
        while step:
            if self._folder.has(self._name(length + step)):
                length, step = length + step, step * 2
            else:
                step //= 2
        return length
