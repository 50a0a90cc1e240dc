"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark supports."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import dirname
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession


class ContentSummary(NamedTuple):
    """File count and total size in bytes."""

    files: int
    bytes: int


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the scheme, as Spark resolves it."""
    hadoop_fs, path = resolve_path(spark, location)
    return hadoop_fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    hadoop_fs, path = resolve_path(spark, location)
    return hadoop_fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a file rather than a directory."""
    hadoop_fs, path = resolve_path(spark, location)
    return hadoop_fs.isFile(path)


def get_content_summary(spark: SparkSession, location: str) -> ContentSummary:
    """Return the file count and total size of a file or directory tree."""
    hadoop_fs, path = resolve_path(spark, location)
    summary = hadoop_fs.getContentSummary(path)
    return ContentSummary(summary.getFileCount(), summary.getLength())


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, in ascending order."""
    hadoop_fs, path = resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in hadoop_fs.globStatus(path) or ()
    )


def iter_glob_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over the paths matching a glob pattern in descending order, fetching them lazily from the JVM."""
    hadoop_fs, path = resolve_path(spark, pattern)
    statuses = hadoop_fs.globStatus(path) or ()
    return (
        statuses[index].getPath().toString() for index in reversed(range(len(statuses)))
    )


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    hadoop_fs, path = resolve_path(spark, pattern)
    return len(hadoop_fs.globStatus(path) or ()) > 0


def make_dirs(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    hadoop_fs, path = resolve_path(spark, location)
    hadoop_fs.mkdirs(path)


def get_modification_time(spark: SparkSession, location: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    hadoop_fs, path = resolve_path(spark, location)
    return hadoop_fs.getFileStatus(path).getModificationTime()


def set_modified(spark: SparkSession, location: str, epoch_ms: int) -> None:
    """Set a file's modification time."""
    hadoop_fs, path = resolve_path(spark, location)
    hadoop_fs.setTimes(path, epoch_ms, -1)


def create(spark: SparkSession, location: str, content: bytes = b"") -> None:
    """Create a small file, failing if it already exists."""
    hadoop_fs, path = resolve_path(spark, location)
    stream = hadoop_fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def create_atomic(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    temp_path = f"{dirname(location)}/_draft-{uuid.uuid4().hex}"
    create(spark, temp_path, content)
    hadoop_fs, path = resolve_path(spark, location)
    if not hadoop_fs.rename(resolve_path(spark, temp_path)[1], path):
        raise OSError(f"{location} could not be created.")


def read(spark: SparkSession, location: str) -> bytes:
    """Read the full contents of a small file."""
    hadoop_fs, path = resolve_path(spark, location)
    stream = hadoop_fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def get_or_set_marker(spark: SparkSession, location: str, value: str) -> str:
    """Return a marker's value, setting it if absent. The value is an empty file's name suffix, to avoid partial writes."""
    existing_markers = glob_paths(spark, f"{location}-*")
    if existing_markers:
        return existing_markers[0].rpartition("-")[2]
    create(spark, f"{location}-{value}")
    return value


def resolve_in_task(location: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a ``qualify_path`` result, for code without JVM access."""
    if location.startswith("file:") or ":/" not in location:
        return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:/*", "/", location))
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", location))


@contextmanager
def written_in_task(location: str) -> Iterator[NativeFile]:
    """Yield an output stream to a hidden temporary file and rename it on success, so task retries are safe."""
    arrow_fs, path = resolve_in_task(location)
    temp_path = f"{dirname(path)}/.attempt-{uuid.uuid4().hex}"
    with arrow_fs.open_output_stream(temp_path) as stream:
        yield stream
    arrow_fs.move(temp_path, path)
