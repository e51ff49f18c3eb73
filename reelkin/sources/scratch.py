"""Utilities for storing intermediate results in the shared checkpoint directory.

Data stored there survives executor loss.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from reelkin.sources.folders import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_TEMPORARY_CHECKPOINTS: ContextVar[list[DataFrame]] = ContextVar(
    "temporary_checkpoints"
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, since its tasks share one disk. It then gets a
    temporary folder, which is removed when the application ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(
            checkpoint_dir
            or ManagedFolder(spark, tempfile.gettempdir(), "reelkin").path
        )
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared scratch directory that is deleted when the application exits."""
    return ManagedFolder(spark, get_checkpoint_root(spark), purpose).path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage, preserving its partitions."""
    get_checkpoint_root(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    _TEMPORARY_CHECKPOINTS.get([]).append(checkpointed_df)
    return checkpointed_df


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """Delete checkpoints created in this context on exit. Results must be saved elsewhere."""
    checkpoints: list[DataFrame] = []
    token = _TEMPORARY_CHECKPOINTS.set(checkpoints)
    try:
        yield
    finally:
        _TEMPORARY_CHECKPOINTS.reset(token)
        for checkpointed_df in checkpoints:
            _remove_checkpoint(checkpointed_df)


def _remove_checkpoint(checkpointed_df: DataFrame) -> None:
    cleaner = checkpointed_df.sparkSession._jsc.sc().cleaner()
    if cleaner.isDefined():
        cleaner.get().doCleanCheckpoint(checkpointed_df._jdf.logicalPlan().rdd().id())


def checkpoint_and_clean_shuffles(rows: DataFrame) -> DataFrame:
    """Run :func:`checkpoint`, then immediately delete the upstream shuffle files.

    Spark otherwise retains them until garbage collection finds them unreferenced.
    """
    # Use a separate query plan so no exchange is shared with other consumers of the DataFrame.
    isolated_df = rows.select("*")
    checkpointed_df = checkpoint(isolated_df)
    isolated_df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def unpersist_and_clean_shuffles(rows: DataFrame) -> None:
    """Unpersist a DataFrame and delete the shuffle files used to populate its cache."""
    rdd = rows.select("*").rdd
    rows.unpersist()
    rdd.cleanShuffleDependencies(blocking=True)


class ManagedCheckpoint:
    """A checkpoint that can be deleted explicitly or on leaving a ``with`` block.

    Inputs go through :func:`checkpoint_and_clean_shuffles` one at a time, so their shuffle files
    never accumulate. Their union is exposed as ``rows``.
    """

    def __init__(self, *parts: DataFrame) -> None:
        self._parts = [checkpoint_and_clean_shuffles(part) for part in parts]
        self.rows = reduce(DataFrame.unionByName, self._parts)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the checkpoint without waiting for garbage collection."""
        for part in self._parts:
            _remove_checkpoint(part)

    def convert(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Transform and checkpoint each part, then return the union of the results.

        Each original checkpoint is deleted as soon as its replacement is written.
        """
        transformed_parts = []
        for part in self._parts:
            transformed_parts.append(checkpoint_and_clean_shuffles(transform(part)))
            _remove_checkpoint(part)
        return reduce(DataFrame.unionByName, transformed_parts)


def checkpoint_with_stats(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame with accurate size statistics for the query planner.

    Iterative self-joins need this. A plain :func:`checkpoint` inherits its plan's size estimate,
    which would be squared on every iteration. Caching the data measures its actual size.
    """
    cached_df = checkpoint(rows).persist()
    try:
        return checkpoint(cached_df)
    finally:
        cached_df.unpersist()


def write_scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table that is deleted when the application exits.

    Unlike a checkpoint, the table is compressed and supports column pruning.
    """
    path = f"{create_scratch_folder(rows.sparkSession, 'table')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_table(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a Parquet copy of ``rows``, read through ``spark`` and deleted on exit."""
    temp_dir = ManagedFolder(spark, get_checkpoint_root(spark), "table")
    try:
        rows.write.parquet(f"{temp_dir.path}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{temp_dir.path}/rows")
    finally:
        temp_dir.remove()
