"""Skew handling that salts hot keys into shards of bounded size."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from reelkin.scaling.concurrency import run_concurrently
from reelkin.scaling.limits import Limits
from reelkin.scaling.sizing import estimate_task_count
from reelkin.sources.scratch import checkpoint

Transform = Callable[[DataFrame], DataFrame]

# Key sizes are estimated from a sample with about this many rows for a key at the hot-key limit.
_EXPECTED_SAMPLES_AT_LIMIT = 64

# Conservative memory estimate per hot key when the list is collected and broadcast.
_BYTES_PER_HOT_KEY = 512

_TOTAL_COLUMNS = ["n_rows", "n_pairs", "n_hot_keys", "n_hot_pairs"]


@dataclass(frozen=True)
class KeySplit:
    """A salting plan: a table's hot keys and the number of shards for each.

    A split only affects partitioning. Every row is assigned to exactly one shard, so results do
    not depend on the accuracy of the size estimates.

    Attributes:
        keys: Key columns: non-null ids, dates or flags.
        spread_by: Columns that identify rows within a key and are hashed to assign shards.
        shard: Name of the salt column, which holds the 0-based shard index within a key.
        hot: Hot keys with their ``_n_shards``, or None if there are none.
        n_rows: Estimated number of rows in the table.
        n_pairs: Estimated number of unordered row pairs that share a key.
        n_hot_keys: Number of hot keys.
        n_hot_pairs: Estimated number of unordered row pairs that share a hot key.
        usual_shards: Default number of shards for keys not in ``hot``.
    """

    keys: list[str]
    spread_by: list[str]
    shard: str
    hot: DataFrame | None
    n_rows: int
    n_pairs: float
    n_hot_keys: int = 0
    n_hot_pairs: float = 0.0
    usual_shards: int = 1

    @classmethod
    def of_one_key(
        cls, key: str, spread_by: str, n_rows: int, limit: int, shard_col: str
    ) -> "KeySplit":
        """Build the split for a table whose ``n_rows`` rows are known to share one key."""
        n_shards = max(1, math.ceil(n_rows / limit))
        n_pairs = math.comb(n_rows, 2)
        return cls(
            [key], [spread_by], shard_col, None, n_rows, n_pairs, usual_shards=n_shards
        )

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        spread_by: Sequence[str],
        limit: int | None = None,
        shard_col: str = "_shard",
    ) -> "KeySplit":
        """Detect keys with more than approximately ``limit`` rows in a single sampling pass."""
        limit = limit or Limits.of(df.sparkSession).hot_key_rows
        sample, stride = sample_for_key_sizes(df, [*spread_by, *keys], limit)
        sizes = (
            sample.groupBy(*keys)
            .count()
            .withColumn("load", col("count") * stride / limit)
        )
        return cls.of_sizes(sizes, stride, keys, spread_by, shard_col)

    @classmethod
    def of_sizes(
        cls,
        sizes: DataFrame,
        stride: int,
        keys: Sequence[str],
        spread_by: Sequence[str],
        shard_col: str = "_shard",
    ) -> "KeySplit":
        """Build a split from per-key ``count`` and ``load`` columns.

        ``count`` is the key's row count in a 1-in-``stride`` sample, and ``load`` is the number
        of tasks needed to process the key.
        """
        spark = sizes.sparkSession
        summary = _summarize_key_sizes(sizes, stride, keys)
        max_broadcast_keys = Limits.of(spark).broadcast_bytes // _BYTES_PER_HOT_KEY
        summary_rows = summary.take(max_broadcast_keys + 2)
        hot_keys = [row.asDict() for row in summary_rows if row["_n_shards"] > 1]
        hot_keys_df = None
        if len(hot_keys) > max_broadcast_keys:
            summary = checkpoint(summary)
            hot_keys_df = summary.filter(col("_n_shards") > 1).select(
                *keys, "_n_shards"
            )
            summary_rows = summary.agg(
                *(F.sum(c).alias(c) for c in _TOTAL_COLUMNS)
            ).collect()
        elif hot_keys:
            hot_summary = spark.createDataFrame(
                pa.Table.from_pylist(hot_keys), summary.schema
            )
            hot_keys_df = broadcast(hot_summary.select(*keys, "_n_shards"))
        totals = {
            name: sum(row[name] for row in summary_rows) for name in _TOTAL_COLUMNS
        }
        return cls(list(keys), list(spread_by), shard_col, hot_keys_df, **totals)

    @property
    def shard_columns(self) -> list[str]:
        """A list containing the shard column, or an empty list if no key needs salting."""
        return [] if self.hot is None and self.usual_shards == 1 else [self.shard]

    @property
    def group_columns(self) -> list[str]:
        """The key and shard columns, which form groups of bounded size after :meth:`scatter`."""
        return self.keys + self.shard_columns

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row to one shard of its key, using a hash that is stable across retries."""
        return self._with_shard(
            df, lambda n: pmod(xxhash64(*self.spread_by), n).cast("int")
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every shard of its key, for joining to :meth:`scatter` output."""
        return self._with_shard(df, lambda n: explode(sequence(lit(0), n - 1)))

    def _with_shard(
        self, df: DataFrame, shard_fn: Callable[[Column], Column]
    ) -> DataFrame:
        default_shards = lit(self.usual_shards)
        if self.hot is None:
            return (
                df.withColumn(self.shard, shard_fn(default_shards))
                if self.shard_columns
                else df
            )
        shard = shard_fn(coalesce("_n_shards", default_shards)).alias(self.shard)
        return df.join(self.hot, self.keys, "left").select(*df.columns, shard)

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows with hot keys."""
        return (
            df.limit(0)
            if self.hot is None
            else df.join(self.hot, self.keys, "left_semi")
        )

    def ordinary_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows whose keys are not hot."""
        return df if self.hot is None else df.join(self.hot, self.keys, "left_anti")

    def branch(self, df: DataFrame, ordinary: Transform, hot: Transform) -> DataFrame:
        """Apply skew-safe ``hot`` to hot keys and cheaper ``ordinary`` to the rest, then union."""
        if self.hot is None:
            return ordinary(df)
        return ordinary(self.ordinary_rows(df)).unionByName(hot(self.hot_rows(df)))


def sample_for_key_sizes(
    df: DataFrame, columns: Sequence[str], limit: int
) -> tuple[DataFrame, int]:
    """Return a sample sized to detect keys with ``limit`` rows, and the inverse sampling rate."""
    stride = max(1, limit // _EXPECTED_SAMPLES_AT_LIMIT)
    return df.filter(pmod(F.hash(*columns), lit(stride)) == 0), stride


def _summarize_key_sizes(
    sizes: DataFrame, stride: int, keys: Sequence[str]
) -> DataFrame:
    """Aggregate size estimates into one row per hot key and one row for all other keys."""
    n_rows = col("count") * stride
    n_shards = ceil("load").cast("int")
    n_pairs = n_rows / 2 * (n_rows - stride)
    return sizes.groupBy(
        *(when(n_shards > 1, col(key)).alias(key) for key in keys)
    ).agg(
        F.max(n_shards).alias("_n_shards"),
        F.sum(n_rows).alias("n_rows"),
        F.sum(n_pairs).alias("n_pairs"),
        count_if(n_shards > 1).alias("n_hot_keys"),
        F.sum(when(n_shards > 1, n_pairs).otherwise(0)).alias("n_hot_pairs"),
    )


def grid_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Run a many-to-many join where both sides may be skewed, salting each by its row id.

    The output for a hot key is split into a grid of tiles distributed across the cluster. Each
    tile joins one bounded chunk from each side.
    """
    spark = left.sparkSession
    limits = Limits.of(spark)
    left_split, right_split = run_concurrently(
        spark,
        lambda: KeySplit.measure(
            left, keys, [left_id], limits.chunk_rows, "_left_chunk"
        ),
        lambda: KeySplit.measure(
            right, keys, [right_id], limits.chunk_rows, "_right_chunk"
        ),
    )
    salt_cols = left_split.shard_columns + right_split.shard_columns
    # By Cauchy-Schwarz, the result is no larger than the geometric mean of the two self-joins.
    max_rows = (
        (2 * left_split.n_pairs + left_split.n_rows)
        * (2 * right_split.n_pairs + right_split.n_rows)
    ) ** 0.5
    n_tasks = estimate_task_count(spark, max_rows, limits.pairs_per_task)
    left = right_split.replicate(left_split.scatter(left)).repartition(
        n_tasks, *keys, *salt_cols
    )
    right = left_split.replicate(right_split.scatter(right)).repartition(
        n_tasks, *keys, *salt_cols
    )
    return left.join(right.hint("merge"), [*keys, *salt_cols]).drop(*salt_cols)
