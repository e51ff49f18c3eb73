"""Retry-safe binary file I/O on shared storage for Spark tasks.

A committed folder holds the files in ``data`` and a Parquet table describing them in ``manifest``.
Tasks stage files in ``drafts`` under names unique to each attempt. Only files listed in Spark's
committed manifest are moved to ``data``, so failed or speculative attempts leave nothing there.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, substring_index

from reelkin.sources import folders

Batches = Iterator[pa.RecordBatch]


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file from :func:`list_files` inside a task, for sequential or random reads."""
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path``, ``file`` name and ``length`` of each file in a folder or glob pattern."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        "path", substring_index("path", "/", -1).alias("file"), "length"
    )


def data_folder(folder: str) -> str:
    """Return the folder where :func:`write_files` puts committed files."""
    return f"{folder}/data"


class RollingFileWriter:
    """Writes the staging files of one task attempt, rolling over once ``file_bytes`` is reached."""

    def __init__(self, folder: str, suffix: str, file_bytes: int) -> None:
        self._store, self._folder = _resolve_uri(f"{folder}/drafts")
        self._prefix = f"part-{TaskContext.get().partitionId():07d}"
        self._suffix = f"{uuid.uuid4().hex[:12]}{suffix}"
        self._file_bytes, self._n_files = file_bytes, 0
        self._name, self._stream = "", None

    def append(self, data: bytes) -> tuple[str, int]:
        """Append ``data`` to a single file and return the file name and start offset."""
        if self._stream is None or self._stream.tell() >= self._file_bytes:
            self.close()
            self._store.create_dir(self._folder)
            self._name = f"{self._prefix}-{self._n_files:05d}-{self._suffix}"
            self._stream = self._store.open_output_stream(
                f"{self._folder}/{self._name}", compression=None, buffer_size=2**20
            )
            self._n_files += 1
        offset = self._stream.tell()
        self._stream.write(data)
        return self._name, offset

    def close(self) -> None:
        """Close the current file, if any."""
        if self._stream is not None:
            self._stream.close()


def write_files(
    df: DataFrame,
    folder: str,
    write_partition: Callable[[Batches, RollingFileWriter], Batches],
    manifest_schema: str,
    suffix: str,
    file_bytes: int,
) -> DataFrame:
    """Write each partition to files in a new folder and return the manifest.

    ``write_partition`` yields manifest rows, whose ``file`` column must list every file it wrote.
    An existing folder raises ``FileExistsError`` and is never overwritten.
    """
    spark = df.sparkSession
    if folders.exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    folder = folders.qualify_path(spark, folder)

    def stage_files(batches: Batches) -> Batches:
        with closing(RollingFileWriter(folder, suffix, file_bytes)) as writer:
            yield from write_partition(batches, writer)

    def commit_files(batches: Batches) -> Batches:
        filesystem, path = _resolve_uri(folder)
        for batch in batches:
            for name in batch["file"].to_pylist():
                target = f"{data_folder(path)}/{name}"
                if not filesystem.get_file_info(target).is_file:
                    filesystem.move(f"{path}/drafts/{name}", target)
            yield batch

    df.mapInArrow(stage_files, manifest_schema).write.parquet(f"{folder}/manifest")
    manifest = spark.read.schema(manifest_schema).parquet(f"{folder}/manifest")
    filesystem, path = _resolve_uri(data_folder(folder))
    filesystem.create_dir(path)
    n_files = (
        manifest.select("file")
        .distinct()
        .mapInArrow(commit_files, "file string")
        .count()
    )
    folders.write_json(
        spark, f"{folder}/{folders.SUCCESS_MARKER}", {"n_files": n_files}
    )
    return manifest


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a committed folder, adding the full ``path`` of each row's file."""
    if not folders.is_finished(spark, folder):
        raise FileNotFoundError(f"{folder} was not written to its end")
    prefix = lit(f"{data_folder(folders.qualify_path(spark, folder))}/")
    return spark.read.parquet(f"{folder}/manifest").withColumn(
        "path", concat(prefix, "file")
    )
