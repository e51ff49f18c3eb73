"""Transformations on movie pair tables, with columns suffixed ``_a`` and ``_b`` for each side."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    collect_list,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from reelkin.scaling.limits import Limits
from reelkin.scaling.sizing import materialize_lookup, fits_broadcast
from reelkin.sources.scratch import checkpoint

PAIR_KEY = ["movie_a", "movie_b"]
LINK_KEY = ["movie_id", "neighbour_id"]

# Large enough to amortize per-row broadcast overhead, small enough for a linear search.
_MOVIES_PER_BUCKET = 32

# Number of vector tiles each lookup task holds in its hash table.
_TILES_PER_LOOKUP = 4


def make_pair_key(first: Column | str, second: Column | str) -> list[Column]:
    """Return the pair key columns for two movie ids, with the lower id first."""
    return [
        least(first, second).alias("movie_a"),
        greatest(first, second).alias("movie_b"),
    ]


def alias_for_side(
    df: DataFrame, side: str, shared_columns: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Rename per-movie columns for side 'a' or 'b', leaving ``shared_columns`` unchanged."""
    renames = {
        name: f"{name}_{side}" for name in df.columns if name not in shared_columns
    }
    return df.withColumnsRenamed(renames | {"movie_id": f"movie_{side}"})


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Drop self-pairs and swap sides so that ``movie_a`` is the lower id."""
    is_ordered = col("movie_a") < col("movie_b")
    ordered_columns = {}
    for name_a in (name for name in pairs.columns if name.endswith("_a")):
        name_b = name_a.removesuffix("_a") + "_b"
        ordered_columns[name_a] = when(is_ordered, col(name_a)).otherwise(col(name_b))
        ordered_columns[name_b] = when(is_ordered, col(name_b)).otherwise(col(name_a))
    return pairs.filter(col("movie_a") != col("movie_b")).withColumns(ordered_columns)


def to_bidirectional_links(pairs: DataFrame) -> DataFrame:
    """Explode each pair into two directed links, ``movie_id`` to ``neighbour_id``, in one pass."""
    directions = (PAIR_KEY, PAIR_KEY[::-1])
    links = (
        struct(col(a).alias("movie_id"), col(b).alias("neighbour_id"))
        for a, b in directions
    )
    return pairs.select(inline(array(*links)), *pairs.drop(*PAIR_KEY).columns)


def filter_pairs_by_movie(pairs: DataFrame, movie_id: int) -> DataFrame:
    """Filter a materialized pair table to rows with ``movie_id`` on either side."""
    return pairs.filter((col("movie_a") == movie_id) | (col("movie_b") == movie_id))


def attach_to_both(
    pairs: DataFrame, movie_attributes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a table keyed by ``movie_id`` to both sides; column ``x`` becomes ``x_a`` and ``x_b``."""
    lookup = materialize_lookup(movie_attributes)
    joined_a = pairs.join(alias_for_side(lookup, "a"), "movie_a", how)
    return joined_a.join(alias_for_side(lookup, "b"), "movie_b", how)


def attach_vectors(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Left join like :func:`attach_to_both`, optimized for values much larger than a pair row.

    Without a broadcast, the first movie's vector is shuffled with its pairs. Using few partitions
    keeps its copies adjacent so they compress well. The second join avoids a sort, which would
    separate them.
    """
    vectors = checkpoint(vectors)
    spark = pairs.sparkSession
    vectors_a = alias_for_side(vectors, "a")
    if fits_broadcast(vectors):
        joined_a = pairs.join(broadcast(vectors_a), "movie_a", "left")
        return joined_a.join(broadcast(alias_for_side(vectors, "b")), "movie_b", "left")
    vectors_per_task = _TILES_PER_LOOKUP * Limits.of(spark).tile_vectors
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(vectors.count() / vectors_per_task),
    )
    joined_a = pairs.join(vectors_a.hint("merge"), "movie_a", "left").repartition(
        n_partitions, "movie_b"
    )
    # Rename after repartitioning: Spark uses its default partition count when both join inputs
    # are bare shuffles.
    vectors_b = alias_for_side(vectors.repartition(n_partitions, "movie_id"), "b")
    return joined_a.join(vectors_b.hint("shuffle_hash"), "movie_b", "left")


@dataclass(frozen=True)
class MovieBundles:
    """Per-movie lookup that hash-buckets several movies into each row to reduce broadcast size."""

    rows: DataFrame
    value: str
    n_bundles: int

    @classmethod
    def if_small(cls, lookup: DataFrame, value_column: str) -> "MovieBundles | None":
        """Bucket a table keyed by ``movie_id``; return None if still too large to broadcast."""
        n_buckets = lookup.count() // _MOVIES_PER_BUCKET + 1
        buckets = checkpoint(
            lookup.groupBy(_hash_bucket("movie_id", n_buckets).alias("bundle"))
            .agg(collect_list(struct("movie_id", value_column)).alias("entries"))
            .select("bundle", "entries.movie_id", f"entries.{value_column}")
        )
        return (
            cls(broadcast(buckets), value_column, n_buckets)
            if fits_broadcast(buckets)
            else None
        )

    def attach_to_both(self, pairs: DataFrame) -> DataFrame:
        """Left join like :func:`attach_to_both`, without shuffling the pairs."""
        buckets = self.rows.toDF("_bundle", "_ids", "_values")
        for side, movie_column in zip("ab", PAIR_KEY, strict=True):
            value = get(
                "_values", (array_position("_ids", col(movie_column)) - 1).cast("int")
            )
            pairs = (
                pairs.withColumn("_bundle", _hash_bucket(movie_column, self.n_bundles))
                .join(buckets, "_bundle", "left")
                .select(*pairs.columns, value.alias(f"{self.value}_{side}"))
            )
        return pairs


def _hash_bucket(movie_column: str, n_buckets: int) -> Column:
    return pmod(xxhash64(col(movie_column).cast("bigint")), lit(n_buckets))
