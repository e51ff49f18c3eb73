"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelkin.sources.runs import Run
from reelkin.sources.scratch import temporary_table
from reelkin.sources.versioned import VersionedTable


def with_trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    """Set a processing-time trigger of ``every`` (e.g. '1 minute'), or ``availableNow`` if unset."""
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in one directory.

    A job resumes from a previously used directory, provided its settings are unchanged. Spark
    replays an incomplete micro-batch with the same batch ID, and tables skip writes whose label is
    already committed, which together give exactly-once semantics.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **settings: Any
    ) -> None:
        self.spark = spark
        self.folder = Run(spark, folder, type(self).__name__, **settings).folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations. New and updated rows are passed to :meth:`apply`."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Apply one micro-batch to the tables. The batch may be replayed after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query in the background. See :func:`with_trigger` for ``every``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._on_batch)
        )
        return with_trigger(writer, every).start()

    def run(self, stream_df: DataFrame, every: str | None = None) -> DataFrame:
        """Run the query until it terminates and return the result."""
        self.start(stream_df, every).awaitTermination()
        return self.read()

    def _table(
        self, table_name: str, schema: str, key_cols: Sequence[str]
    ) -> VersionedTable:
        """Return a table bucketed by its first key column, so batch lookups can prune buckets."""
        return VersionedTable(
            self.spark,
            f"{self.folder}/{table_name}",
            schema,
            key_cols,
            bucket_by=key_cols[:1],
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so its stateful operators run only once. This also moves processing
        # to the job's own session, since the streaming session disables adaptive query execution.
        with temporary_table(self.spark, batch_df) as materialized_df:
            self.apply(materialized_df, f"batch-{batch_id}")
