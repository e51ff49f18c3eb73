"""File operations using the Hadoop FileSystem API, supporting any URI that Spark can read."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def unique_suffix() -> str:
    """Return a random suffix to avoid collisions between attempts to write the same output."""
    return uuid.uuid4().hex[:16]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves the path to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def list_completed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subfolders that have a ``_SUCCESS`` marker."""
    fs, pattern = _resolve_hadoop_path(spark, f"{folder}/*/{SUCCESS_MARKER}")
    markers = fs.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or below the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of a path or glob for detecting added, removed or replaced files."""
    fs, pattern = _resolve_hadoop_path(spark, path)
    n_files = n_bytes = last_modified = 0
    for status in fs.globStatus(pattern) or []:
        summary = fs.getContentSummary(status.getPath())
        n_files += summary.getFileCount()
        n_bytes += summary.getLength()
        last_modified = max(last_modified, status.getModificationTime())
    return f"{n_files}-{n_bytes}-{last_modified}"


def commit_staged_path(
    spark: SparkSession, staging_path: str, target_path: str
) -> None:
    """Rename a staging path to its target path, which must not already exist."""
    fs, source = _resolve_hadoop_path(spark, staging_path)
    _, destination = _resolve_hadoop_path(spark, target_path)
    if fs.exists(destination):
        raise FileExistsError(f"{target_path} already exists")
    if not fs.rename(source, destination):
        raise OSError(f"Could not move {staging_path} to {target_path}")


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file atomically."""
    staging_path = f"{path}.draft-{unique_suffix()}"
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(json.dumps(value, indent=2).encode()))
    finally:
        stream.close()
    commit_staged_path(spark, staging_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class ManagedFolder:
    """A new, randomly named temporary folder. This library never deletes any other path."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent}/{prefix}-{unique_suffix()}"
        self._files, self._location = _resolve_hadoop_path(spark, self.path)
        if self._files.exists(self._location) or not self._files.mkdirs(self._location):
            raise OSError(f"Could not make a new folder at {self.path}")
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder now instead of on application exit."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)
