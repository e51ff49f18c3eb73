"""Size thresholds at which operators switch execution strategy."""

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

SETTING_PREFIX = "spark.reelkin."


@dataclass(frozen=True)
class Limits:
    """Size thresholds, each configurable on the session as ``spark.reelkin.<field>``.

    Attributes:
        broadcast_bytes: Maximum measured size of a broadcast table; larger tables are shuffled.
        hot_key_rows: Row count above which a key is split across multiple tasks.
        chunk_rows: Maximum rows per key from each side of a join in one task.
        pairs_per_task: Target number of co-ratings aggregated per task.
        pairs_per_lookup: Cost of looking up one co-rating, relative to aggregating one.
        ratings_per_block: Maximum ratings held in memory per task of an iterative job.
        vectors_per_block: Maximum vectors sent or received per task of a factor model.
        model_rows: Maximum genres or centroid weights in an in-memory model.
        tile_vectors: Maximum vectors that a search task scores its queries against.
        cell_vectors: Target number of vectors per cell in an exact search.
        bucket_bytes: Size of a stored table's buckets, which a lookup either reads or prunes.
    """

    broadcast_bytes: int = 64 * 2**20
    hot_key_rows: int = 100_000
    chunk_rows: int = 1024
    pairs_per_task: int = 1_000_000
    pairs_per_lookup: int = 3
    ratings_per_block: int = 4_000_000
    vectors_per_block: int = 1_000_000
    model_rows: int = 100_000
    tile_vectors: int = 65_536
    cell_vectors: int = 4096
    bucket_bytes: int = 32 * 2**20

    @classmethod
    def of(cls, spark: SparkSession) -> "Limits":
        """Read the limits from the session config, falling back to the defaults."""
        values = {
            field.name: int(
                spark.conf.get(SETTING_PREFIX + field.name, str(field.default))
            )
            for field in fields(cls)
        }
        return cls(**values)
