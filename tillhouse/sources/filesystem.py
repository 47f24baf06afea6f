"""File system operations that Spark's DataFrame API does not provide.

They use the session's Hadoop configuration, so they work on any storage Spark can read.
"""

import uuid
from collections.abc import Iterator
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """File metadata, with the modification time in microseconds since the Unix epoch."""

    name: str
    size: int
    modified_micros: int

    @property
    def modified_at(self) -> datetime:
        """The file's modification time, in UTC."""
        return datetime(1970, 1, 1) + timedelta(microseconds=self.modified_micros)


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and fully qualified `Path` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as an absolute path with a scheme."""
    return resolve_path(spark, location)[1].toString()


def to_uri(spark: SparkSession, location: str) -> str:
    """Return the qualified URI, percent-encoded to match a file scan's `_metadata`."""
    return resolve_path(spark, qualify_path(spark, location))[1].toUri().toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    fs, path = resolve_path(spark, location)
    return fs.exists(path)


def require_exists(spark: SparkSession, location: str) -> None:
    """Raise `FileNotFoundError` if the location does not exist."""
    if not exists(spark, location):
        raise FileNotFoundError(f"There is nothing at {location}")


def require_writable(spark: SparkSession, folder: str) -> None:
    """Raise an error if the folder is not writable."""
    probe = f"{folder}/_probe-{uuid.uuid4().hex}"
    write_bytes(spark, probe, b"\0")
    fs, path = resolve_path(spark, probe)
    fs.delete(path, False)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, path = resolve_path(spark, location)
    fs.mkdirs(path)


def files(spark: SparkSession, folder: str) -> Iterator[FileEntry]:
    """Yield a folder's files non-recursively, including hidden files that Spark scans skip."""
    require_exists(spark, folder)
    fs, path = resolve_path(spark, folder)
    for status in fs.listStatus(path):
        if status.isFile():
            name = status.getPath().getName()
            millis = status.getModificationTime()
            yield FileEntry(name, status.getLen(), 1000 * millis)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Fetch a folder's entry names in one call. Returns an empty list if it does not exist."""
    fs, path = resolve_path(spark, folder)
    if not fs.exists(path):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(path)
    )
    path_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(paths)
    return [
        entry.rpartition("/")[2]
        for entry in path_seq.mkString("\0").split("\0")
        if entry
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to `target`, which must not already exist."""
    fs, path = resolve_path(spark, target)
    if fs.exists(path):
        raise FileExistsError(f"Another job has written {target}")
    if not fs.rename(resolve_path(spark, source)[1], path):
        raise OSError(f"Could not move {source} to {target}")


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, path = resolve_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file."""
    fs, path = resolve_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    temp_path = f"{location}.{uuid.uuid4().hex}"
    write_bytes(spark, temp_path, text.encode())
    move(spark, temp_path, location)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a text file written by `write_text_atomic`."""
    fs, path = resolve_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
