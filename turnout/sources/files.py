"""File utilities for any Hadoop-compatible file system available to Spark."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from turnout.errors import StorageError
from turnout.session import get_shared_folder


class Location:
    """A file or directory at a Spark path. Its methods never delete or overwrite data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def qualified(self) -> str:
        """The fully qualified path, which resolves to the same location on every node."""
        return self._system.makeQualified(self._hadoop_path).toString()

    @property
    def uri(self) -> str:
        """The fully qualified path with special characters percent-encoded."""
        return self._system.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._hadoop_path)

    def total_size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._hadoop_path).getLength()

    def count_files(self, suffix: str) -> int:
        """Count files ending in ``suffix`` in this directory and its immediate subdirectories."""
        patterns = (self / f"*{suffix}", self / f"*/*{suffix}")
        return sum(
            len(self._system.globStatus(pattern._hadoop_path)) for pattern in patterns
        )

    def names(self) -> list[str]:
        """List entry names in sorted order. Each needs JVM calls, so avoid large directories."""
        statuses = self._system.globStatus((self / "*")._hadoop_path)
        return [status.getPath().getName() for status in statuses]

    def move_to(self, target: "Location") -> None:
        """Move to ``target`` with a single rename, failing if it already exists."""
        self._system.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise StorageError(
                f"cannot create {target.path}; is another job writing there?"
            )

    def read_text(self) -> str:
        """Read a small text file into memory."""
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_file._hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory on shared storage and delete it when the context exits."""
    temp_dir = Location(spark, get_shared_folder(spark)) / f"scratch-{uuid.uuid4().hex}"
    temp_dir._system.mkdirs(temp_dir._hadoop_path)
    try:
        yield temp_dir.path
    finally:
        temp_dir._system.delete(temp_dir._hadoop_path, True)


class Journal:
    """An append-only log of versioned JSON files, where the latest holds the current state."""

    def __init__(self, folder: Location) -> None:
        self._folder = folder

    def latest(self) -> tuple[int, dict]:
        """Return the latest version and its document, or ``(0, {})`` if the journal is empty.

        Versions are contiguous, so binary search finds the latest without listing the directory.
        """
        upper_bound = 1
        while self._entry(upper_bound).exists():
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda v: not self._entry(v).exists(),
        )
        return version, json.loads(self._entry(version).read_text()) if version else {}

    def write(self, version: int, document: dict) -> None:
        """Append an entry, failing if another writer has already committed this version."""
        self._entry(version).write_text(json.dumps(document))

    def _entry(self, version: int) -> Location:
        return self._folder / f"{version:010d}.json"
