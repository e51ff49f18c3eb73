"""Versioned Parquet tables that support upserts and deletes by key with concurrent readers."""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from reelkin.scaling.limits import Limits
from reelkin.scaling.sizing import semi_join
from reelkin.sources import folders
from reelkin.sources.tables import create_empty_table, writer_with_success_marker

# A version is a full snapshot, one merge's change set, or all changes since the last snapshot
# compacted into one change set.
_FULL = "full"
_CHANGES = "changes"
_FOLDED = "folded"

# Only recent writes are ever replayed, so older labels can be discarded.
_MAX_RETAINED_LABELS = 100


class Version(NamedTuple):
    """Metadata for a committed version in directory ``name``, bucketed if ``n_buckets`` > 1."""

    number: int
    kind: str
    label: str | None
    name: str
    n_bytes: int
    n_buckets: int


class VersionedTable:
    """A single-writer, merge-on-read table stored as one Parquet directory per version.

    A merge writes only the changed keys. A version is committed by writing a numbered manifest
    that lists the directories making up the table at that version. Readers never see a partial
    write or list the history, and an interrupted write leaves the last committed version current.
    Labels act as idempotency keys: a write with a recently used label is skipped, so replays are
    safe. Files are never overwritten or deleted.

    Key columns must not be null. Rows may share a key, in which case they are replaced together.
    If ``bucket_by`` is set to a subset of the key columns, large versions are hash-bucketed on
    those columns, and lookups on them scan only the matching buckets.

    Attributes:
        max_change_sets: Number of live change sets at which the next merge triggers compaction.
        max_changed_share: Ratio of change set size to snapshot size at which compaction rewrites
            the full table.
    """

    max_change_sets = 12
    max_changed_share = 0.25

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.key = list(key)
        self.partition_by = partition_by
        self.bucket_by = list(bucket_by)
        self._types = StructType.fromDDL(schema)
        self.columns = self._types.names
        self._last_seen = 0

    def pointer_path(self, version_number: int) -> str:
        """Return the path of the manifest file that commits a version."""
        return f"{self.folder}/_versions/{version_number:010d}.json"

    def path(self, version: Version) -> str:
        """Return a version's data directory."""
        return f"{self.folder}/{version.name}"

    def version_number(self) -> int:
        """Return the current version number, or 0 before the first write.

        Uses exponential search from the last known version, so it needs only one existence check
        when there are no new commits.
        """
        latest, step = self._last_seen, 1
        while step:
            if folders.exists(self.spark, self.pointer_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        self._last_seen = latest
        return latest

    def live_versions(self, as_of: int | None = None) -> list[Version]:
        """Return the latest snapshot and subsequent change sets, optionally at version ``as_of``."""
        return [Version(*fields) for fields in self._pointer(as_of)["live"]]

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first. This reads every manifest."""
        return [self.live_versions(i + 1)[-1] for i in range(self.version_number())]

    def has(self, label: str | None) -> bool:
        """Return whether a recent version was committed with ``label``."""
        return label is not None and label in self._pointer()["labels"]

    def superseded_folders(self) -> list[str]:
        """List directories the current version no longer needs, for a retention job to expire."""
        live_versions = self.live_versions()
        unreferenced = set(
            folders.list_completed_subfolders(self.spark, self.folder)
        ) - {v.name for v in live_versions}
        in_progress_prefix = (
            f"{live_versions[-1].number + 1 if live_versions else 0:010d}"
        )
        return [
            f"{self.folder}/{name}"
            for name in sorted(unreferenced)
            if name < in_progress_prefix
        ]

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current version or version ``as_of``. Empty before the first write."""
        return self._read(self.live_versions(as_of))

    def read_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Semi-join the current rows with ``lookup_df`` on all of its columns."""
        versions, buckets = self.live_versions(), None
        n_buckets = max((version.n_buckets for version in versions), default=1)
        if n_buckets > 1 and {*self.bucket_by} <= {*lookup_df.columns}:
            buckets_df = lookup_df.select(self._bucket(n_buckets)).distinct()
            buckets = [bucket for (bucket,) in buckets_df.collect()]
        df = self._read(versions, buckets)
        return semi_join(df, lookup_df) if versions else df

    def publish(self, df: DataFrame, label: str | None = None) -> None:
        """Atomically replace the table's contents with a new snapshot."""
        self._write(self._flagged(df), _FULL, label)

    def merge(
        self, df: DataFrame, remove: DataFrame | None = None, label: str | None = None
    ) -> None:
        """Upsert ``df`` by key and delete the keys in ``remove`` that are not also in ``df``."""
        versions = self.live_versions()
        if not versions:
            self.publish(df, label)
            return
        changes_df = self._flagged(df)
        if remove is not None:
            tombstones_df = remove.select(*self.key, lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        if len(versions) <= self.max_change_sets:
            self._write(changes_df, _CHANGES, label)
        else:
            self._compact(
                versions,
                changes_df.withColumn("_version", lit(versions[-1].number + 1)),
                label,
            )

    def _pointer(self, version_number: int | None = None) -> dict[str, list]:
        version_number = (
            self.version_number() if version_number is None else version_number
        )
        if version_number == 0:
            return {"live": [], "labels": []}
        return folders.read_json(self.spark, self.pointer_path(version_number))

    def _read(
        self, versions: list[Version], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        if not versions:
            return create_empty_table(self.spark, self.schema)
        return self._applied(
            *(self._scan(version, buckets) for version in versions)
        ).select(*self.columns)

    def _compact(
        self, versions: list[Version], changes_df: DataFrame, label: str | None
    ) -> None:
        snapshot_bytes = versions[0].n_bytes
        change_bytes = sum(version.n_bytes for version in versions[1:])
        snapshot_df, *change_sets = map(self._scan, versions)
        if change_bytes < self.max_changed_share * snapshot_bytes:
            self._write(
                self._newest(*change_sets, changes_df), _FOLDED, label, change_bytes
            )
        else:
            merged_df = self._applied(snapshot_df, *change_sets, changes_df)
            self._write(merged_df, _FULL, label, snapshot_bytes + change_bytes)

    def _newest(self, *change_sets: DataFrame) -> DataFrame:
        """Return each key's rows and tombstones from the latest change set containing that key."""
        if len(change_sets) == 1:
            return change_sets[0]
        changes_df = reduce(DataFrame.unionByName, change_sets)
        latest_versions_df = changes_df.groupBy(*self.key).agg(
            F.max("_version").alias("_version")
        )
        return changes_df.join(
            latest_versions_df, latest_versions_df.columns, "left_semi"
        )

    def _applied(self, snapshot_df: DataFrame, *change_sets: DataFrame) -> DataFrame:
        if not change_sets:
            return snapshot_df
        changed_keys_df = reduce(
            DataFrame.union, (df.select(*self.key) for df in change_sets)
        )
        upserts_df = self._newest(*change_sets).filter(~col("_removed"))
        return snapshot_df.join(
            changed_keys_df.distinct(), self.key, "left_anti"
        ).unionByName(upserts_df)

    def _flagged(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns, lit(False).alias("_removed"))

    def _bucket(self, n_buckets: int) -> Column:
        bucket_cols = (
            col(name).cast(self._types[name].dataType) for name in self.bucket_by
        )
        return pmod(xxhash64(*bucket_cols), lit(n_buckets))

    def _scan(
        self, version: Version, buckets: Sequence[int] | None = None
    ) -> DataFrame:
        """Read one version's data, optionally pruned to ``buckets``.

        Bucket counts are powers of two, so IDs from a larger count map to a smaller one by modulo.
        """
        paths = [self.path(version)]
        if buckets is not None and version.n_buckets > 1:
            bucket_paths = {
                f"{paths[0]}/_bucket={bucket % version.n_buckets}" for bucket in buckets
            }
            paths = [
                path
                for path in sorted(bucket_paths)
                if folders.exists(self.spark, path)
            ]
        schema = f"{self.schema}, _removed boolean"
        reader = self.spark.read.schema(schema)
        df = (
            reader.parquet(*paths).drop("_bucket")
            if paths
            else create_empty_table(self.spark, schema)
        )
        return df.withColumn("_version", lit(version.number))

    def _write(
        self, df: DataFrame, kind: str, label: str | None, estimated_bytes: int = 0
    ) -> None:
        """Write and commit a new version. ``estimated_bytes`` is 0 if the size is unknown."""
        if self.has(label):
            return
        manifest = self._pointer()
        version = self._store(
            df, Version(self.version_number() + 1, kind, label, "", estimated_bytes, 1)
        )
        if version.n_buckets == 1 and self._buckets_for(version.n_bytes) > 1:
            version = self._store(self._scan(version), version)
        retained_versions = {
            _FULL: [],
            _FOLDED: manifest["live"][:1],
            _CHANGES: manifest["live"],
        }[kind]
        labels = [*manifest["labels"], label][-_MAX_RETAINED_LABELS:]
        manifest = {"live": [*retained_versions, version], "labels": labels}
        folders.write_json(self.spark, self.pointer_path(version.number), manifest)

    def _buckets_for(self, n_bytes: int) -> int:
        min_buckets = (
            math.ceil(n_bytes / Limits.of(self.spark).bucket_bytes)
            if self.bucket_by
            else 1
        )
        return 2 ** max(0, min_buckets - 1).bit_length()

    def _store(self, df: DataFrame, pending_version: Version) -> Version:
        """Write ``df`` to a new directory, deriving the bucket count from the estimated size."""
        dir_name = f"{pending_version.number:010d}.{pending_version.kind}.{folders.unique_suffix()}"
        version = pending_version._replace(
            name=dir_name, n_buckets=self._buckets_for(pending_version.n_bytes)
        )
        df = df.drop("_version")
        partition_by = self.partition_by
        if version.n_buckets > 1:
            df = df.withColumn("_bucket", self._bucket(version.n_buckets))
            df = df.hint("rebalance", "_bucket")
            partition_by = ["_bucket", *partition_by]
        writer_with_success_marker(df, partition_by).parquet(self.path(version))
        return version._replace(
            n_bytes=folders.size_in_bytes(self.spark, self.path(version))
        )
