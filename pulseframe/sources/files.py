"""Helpers for small files and directories on any Hadoop-compatible file system."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

STATUS_FILE = "_STATUS"
# The leading underscore hides this directory from Spark's readers.
ARCHIVE_FOLDER = "_earlier"


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def first_data_files(spark: SparkSession, location: str, limit: int) -> list[str]:
    """List up to ``limit`` data files that Spark would read, as paths relative to ``location``."""
    fs, path = resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        return []
    root = fs.makeQualified(path).toString()
    file_iterator = fs.listFiles(path, True)
    data_files = []
    while len(data_files) < limit and file_iterator.hasNext():
        relative_path = file_iterator.next().getPath().toString().removeprefix(root)
        if "/_" not in relative_path and "/." not in relative_path:
            data_files.append(relative_path)
    return data_files


def archive(spark: SparkSession, location: str) -> None:
    """Move existing data at ``location`` to a sibling ``_earlier/<UTC time>/`` directory, freeing the path.

    Spark's overwrite mode would delete the data before the new version is computed. Archives are never deleted.
    """
    fs, path = resolve_hadoop_path(spark, location)
    if fs.exists(path):
        archive_dir = (
            f"{fs.makeQualified(path).getParent().toString()}/{ARCHIVE_FOLDER}"
        )
        _, target = resolve_hadoop_path(
            spark,
            f"{archive_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}/{path.getName()}",
        )
        if not (fs.mkdirs(target.getParent()) and fs.rename(path, target)):
            raise OSError(f"{location} exists and can't be archived in {archive_dir}")


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write bytes to a small file, overwriting it if it exists."""
    fs, path = resolve_hadoop_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a UTF-8 text file, overwriting it if it exists."""
    write_bytes(spark, location, text.encode())


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file as bytes."""
    fs, path = resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        raise FileNotFoundError(location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, location: str, document: Any) -> None:
    """Write a JSON document. Doubles must be finite, and round-trip exactly through :func:`read_json`."""
    write_text(spark, location, json.dumps(document, indent=2, allow_nan=False) + "\n")


def read_json(spark: SparkSession, location: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_bytes(spark, location))


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[None]:
    """Mark ``folder`` as started on entry, and as finished only if the ``with`` block succeeds."""
    write_text(spark, f"{folder}/{STATUS_FILE}", "started")
    yield
    write_text(spark, f"{folder}/{STATUS_FILE}", "finished")


def is_published(spark: SparkSession, folder: str) -> bool:
    """Return whether the latest :func:`publishing` block for ``folder`` completed successfully."""
    status_path = f"{folder}/{STATUS_FILE}"
    return exists(spark, status_path) and read_bytes(spark, status_path) == b"finished"
