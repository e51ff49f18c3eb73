"""Output folder management for resumable job runs."""

import json
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelkin.sources import folders
from reelkin.sources.scratch import create_scratch_folder, temporary_checkpoints
from reelkin.sources.tables import (
    drafted,
    writer_with_success_marker,
    read_table,
    table_path,
    write_table,
)

logger = logging.getLogger(__name__)

SETTINGS_FILE = "settings.json"
REPORT_FILE = "report.json"
SCHEMA_SUFFIX = ".schema.json"


class Run:
    """A job run, backed by a folder holding its settings, its report and one table per stage.

    Restarting the job with the same folder resumes the run: completed stages are read instead of
    recomputed. Resuming with different settings or changed inputs raises an error, since the
    completed stages would be stale. If no folder is given, output goes to scratch space and is
    deleted on application exit.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None, job: str, **settings: Any
    ) -> None:
        self.spark = spark
        self.job = job
        self.folder = folder or create_scratch_folder(spark, job)
        self._can_resume = folder is not None
        self._pin(
            SETTINGS_FILE,
            json.loads(json.dumps({"job": job, **settings}, default=asdict)),
        )

    def _pin(self, file_name: str, metadata: dict[str, Any]) -> None:
        """Save metadata on the first attempt and validate that it matches on later attempts."""
        if not self._can_resume:
            return
        path = self.path(file_name)
        if not folders.exists(self.spark, path):
            folders.write_json(self.spark, path, metadata)
        elif (saved := folders.read_json(self.spark, path)) != metadata:
            raise ValueError(
                f"{self.folder} holds another run, with {saved} instead of {metadata}"
            )

    def pin_input(self, name: str, path: str) -> None:
        """Pin the run to the current fingerprint of an input file, folder or glob."""
        if self._can_resume:
            metadata = {
                "path": path,
                "fingerprint": folders.fingerprint(self.spark, path),
            }
            self._pin(f"inputs/{name}.json", metadata)

    def read_input(self, data_dir: str, name: str) -> DataFrame:
        """Read an input table from ``data_dir`` and pin the run to its current fingerprint."""
        self.pin_input(name, table_path(data_dir, name))
        return read_table(self.spark, data_dir, name)

    def path(self, name: str) -> str:
        """Return the path of a stage or file in the run folder."""
        return f"{self.folder}/{name}"

    def is_finished(self, name: str) -> bool:
        """Return whether the stage has already completed."""
        return folders.is_finished(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read the output table of a completed stage."""
        return read_stage(self.spark, self.folder, name)

    def table(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> DataFrame:
        """Return the stage's table, building and writing it if the stage has not completed."""
        if self.is_finished(name):
            logger.info("%s: keeping finished stage %s", self.job, name)
            return self.read(name)
        df = build_fn()
        self._keep_schema(name, df)
        return write_table(df, self.path(name), partition_by=partition_by, **options)

    def table_in_parts(
        self,
        name: str,
        build_fns: Iterable[Callable[[], DataFrame]],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Like :meth:`table`, but write one or more batches, deleting checkpoints after each."""
        if not self.is_finished(name):
            with drafted(self.spark, self.path(name)) as staging_path:
                for build_fn in build_fns:
                    with temporary_checkpoints():
                        df = build_fn()
                        self._keep_schema(name, df)
                        writer_with_success_marker(df, partition_by).parquet(
                            staging_path, mode="append"
                        )
        return self.read(name)

    def _keep_schema(self, name: str, df: DataFrame) -> None:
        if not folders.exists(self.spark, self.path(name + SCHEMA_SUFFIX)):
            folders.write_json(
                self.spark, self.path(name + SCHEMA_SUFFIX), df.schema.jsonValue()
            )

    def figure(self, name: str, compute_fn: Callable[[], Any]) -> Any:
        """Return a small value, computed on the first attempt and cached as JSON for later ones."""
        path = self.path(f"figures/{name}.json")
        if not folders.exists(self.spark, path):
            folders.write_json(self.spark, path, compute_fn())
        return folders.read_json(self.spark, path)

    def report(self, **metrics: Any) -> None:
        """Log the run's summary metrics and save them unless a report already exists."""
        logger.info("%s: %s", self.job, json.dumps(metrics))
        if not folders.exists(self.spark, self.path(REPORT_FILE)):
            folders.write_json(self.spark, self.path(REPORT_FILE), metrics)


def read_stage(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a completed stage's table from the run in ``folder``, using its saved schema."""
    schema = StructType.fromJson(
        folders.read_json(spark, f"{folder}/{name}{SCHEMA_SUFFIX}")
    )
    return spark.read.schema(schema).parquet(f"{folder}/{name}").select(*schema.names)


def read_report(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Read the metrics reported by the run in ``folder``."""
    return folders.read_json(spark, f"{folder}/{REPORT_FILE}")
