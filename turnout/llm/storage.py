"""Direct binary file I/O from Spark tasks, on any file system that PyArrow supports."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from turnout.errors import StorageError
from turnout.sources.files import Location


def require_empty_folder(spark: SparkSession, path: str) -> Location:
    """Return the output folder, raising ``StorageError`` if it already contains data."""
    folder = Location(spark, path)
    if folder.exists() and folder.total_size():
        raise StorageError(f"{path} is not empty")
    return folder


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        uri if uri.startswith("/") else quote(uri, safe="%/:@?=&")
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically by moving a temporary file into place on success.

    A retried task overwrites its own output, and a failed task leaves only a hidden temporary file.
    """
    fs, path = _resolve_filesystem(uri)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)
