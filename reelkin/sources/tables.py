"""Input table schemas and helpers for reading and writing unversioned tables."""

import posixpath
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelkin.sources import folders

SCHEMAS = {
    "rating_lines": "line_id bigint, file_name string, raw_line string",
    "movie_lines": "line_id bigint, raw_line string",
    "feature_lines": "line_id bigint, raw_line string",
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at timestamp",
    "movies": "movie_id bigint, title string, genres string",
    "movie_vectors": "movie_id bigint, features array<double>",
    "genre_centroids": "cluster_id bigint, genre string, weight double",
    "rating_events": (
        "event_id bigint, user_id bigint, movie_id bigint, rating double, is_removal boolean, "
        "rated_at timestamp, received_at timestamp"
    ),
    "catalog_changes": (
        "change_id bigint, movie_id bigint, title string, genres string, is_removal boolean, "
        "changed_at timestamp"
    ),
    "anchor_requests": "request_id bigint, user_id bigint, movie_id bigint, requested_at timestamp",
}

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 1000


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its schema from :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream using its schema from :data:`SCHEMAS`."""
    path = table_path(data_dir, table_name)
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    if folders.is_file(spark, path):
        # File streams require a directory or glob, so match a single file with a glob pattern.
        path = f"{data_dir}/{{{posixpath.basename(path)}}}"
    return reader.parquet(path)


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any query plan."""
    return spark.createDataFrame([], schema).limit(0)


def create_small_table(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a small model or report DataFrame via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def writer_with_success_marker(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker regardless of the cluster default."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    return writer.partitionBy(*partition_by) if partition_by else writer


@contextmanager
def drafted(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path and commit it on success to ``path``, which must not already exist."""
    if folders.exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    staging_path = f"{path}.draft-{folders.unique_suffix()}"
    yield staging_path
    folders.commit_staged_path(spark, staging_path, path)


def write_table(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Write ``rows`` to a new directory and return a DataFrame that reads from it.

    The directory appears only once the write completes, so an interrupted write never blocks a
    retry. An existing path raises ``FileExistsError`` and is never overwritten. ``options`` are
    passed to the writer.
    """
    spark = rows.sparkSession
    with drafted(spark, path) as staging_path:
        writer_with_success_marker(rows, partition_by).save(
            staging_path, format=file_format, **options
        )
    return spark.read.load(path, format=file_format, schema=rows.schema).select(
        *rows.columns
    )
