"""Sparse matrix multiplication using the stripes pattern, the basis of all movie pair tables.

A basket is usually one user's ratings. A stripe is one row per movie and basket that holds the
basket's movies with higher ids as an array. Stripes are partitioned by movie, so all occurrences of
a pair are exploded in the same task. Each co-occurrence is shuffled once, as an array element
rather than a row, and usually takes four bytes; see :mod:`reelkin.operators.packing`. It then feeds
directly into a hash aggregate, whose output is filtered before any further shuffle.

Both kinds of key skew are handled. Large baskets are split into chunks whose combinations are
distributed across the cluster. Movies with many or long stripes are salted across shards, and
their partial aggregates are then merged.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    equal_null,
    explode_outer,
    greatest,
    inline_outer,
    posexplode_outer,
)

from reelkin.operators.packing import (
    ARRAY_COLUMNS,
    Packing,
    cells_after,
    zip_entries,
    sorts_after,
)
from reelkin.operators.pair_rows import PAIR_KEY
from reelkin.scaling.concurrency import run_concurrently
from reelkin.scaling.limits import Limits
from reelkin.scaling.sizing import prefilter_by_bitmap, estimate_pair_task_count
from reelkin.scaling.skew import KeySplit, sample_for_key_sizes
from reelkin.sources.scratch import checkpoint_and_clean_shuffles

# Slicing stripes is this many times cheaper per pair than aggregating them.
_SLICING_SPEEDUP = 4


@dataclass(frozen=True)
class Stripes:
    """Cells keyed by basket and ``movie_id``, with hot-key splits for baskets and movies.

    In a co-occurrence, a cell value column ``x`` appears as ``x_a`` and ``x_b``. With ``both_ways``,
    each stripe holds its entire basket and every pair is emitted in both directions.
    """

    cells: DataFrame
    baskets: KeySplit
    movies: KeySplit
    packing: Packing
    both_ways: bool = False

    @classmethod
    def of(cls, cells: DataFrame, basket_keys: Sequence[str]) -> "Stripes":
        """Profile ``cells``. This scans them, so materialize them first if costly to recompute."""
        spark = cells.sparkSession
        chunk_rows = Limits.of(spark).chunk_rows
        basket_split, movie_split, packing = run_concurrently(
            spark,
            lambda: KeySplit.measure(
                cells, basket_keys, ["movie_id"], chunk_rows, "_chunk"
            ),
            lambda: _split_by_work(cells, basket_keys),
            lambda: Packing.of(cells, basket_keys),
        )
        return cls(cells, basket_split, movie_split, packing)

    def aggregate(
        self, aggregates: Sequence[Column], by: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate by pair (``movie_a`` < ``movie_b``) and the basket columns in ``by``."""
        n_partitions = self._tasks(1)

        def aggregate_stripes(
            stripes: DataFrame, partition_keys: Sequence[str]
        ) -> DataFrame:
            # Sorting limits the aggregate's working set to one movie's pairs at a time.
            partitioned = stripes.repartition(
                n_partitions, *partition_keys
            ).sortWithinPartitions("movie_a")
            return self._expanded(partitioned).groupBy(*by, *PAIR_KEY).agg(*aggregates)

        return self.movies.branch(
            self._cut(read_twice=self.movies.hot is not None),
            ordinary=lambda stripes: aggregate_stripes(stripes, ["movie_a"]),
            hot=lambda stripes: aggregate_stripes(
                self.movies.scatter(stripes), self.movies.group_columns
            ),
        )

    def co_occurrences_of(self, pairs: DataFrame) -> DataFrame:
        """Return co-occurrences of ``pairs``, which must fit a broadcast; no stripe is shuffled."""
        co_occurrences = self._expanded(self._cut(read_twice=False))
        return co_occurrences.join(broadcast(pairs), PAIR_KEY, "semi")

    def co_occurrences_around(self, pairs: DataFrame) -> DataFrame:
        """Prefilter co-occurrences by a materialized pair table of any size.

        The result may include false positives. Stripes are not shuffled.
        """
        return prefilter_by_bitmap(
            self._expanded(self._cut(read_twice=False, speedup=1)), pairs
        )

    def _tasks(self, speedup: int) -> int:
        n_pairs = self.baskets.n_pairs * (2 if self.both_ways else 1)
        return estimate_pair_task_count(self.cells.sparkSession, n_pairs / speedup)

    def _cut(self, read_twice: bool, speedup: int = _SLICING_SPEEDUP) -> DataFrame:
        """Build one stripe per cell: ``*_a`` columns plus the basket's packed higher-id movies."""
        basket_split = self.baskets
        n_partitions = self._tasks(speedup)
        chunks = self.packing.lists(
            basket_split.scatter(self.cells), basket_split.group_columns, n_partitions
        )
        if read_twice or basket_split.hot is not None:
            chunks = checkpoint_and_clean_shuffles(chunks)
        exploded = chunks.select(
            "*", posexplode_outer(zip_entries()).alias("position", "own")
        )
        stripes = self._stripes(exploded, col("position"))
        if basket_split.hot is not None:
            stripes = stripes.unionByName(
                self._stripes(_join_across_chunks(chunks, basket_split, n_partitions))
            )
        return stripes

    def _stripes(
        self, exploded: DataFrame, position: Column | None = None
    ) -> DataFrame:
        """Slice each row's packed list to the movies with a higher id than its ``own`` entry."""
        columns_a = self.packing.unpack(
            "a", *(col("own")[name] for name in ARRAY_COLUMNS)
        )
        movie_a = col("movie_a")
        value_columns = (f"{name}_a" for name in self.packing.common)
        if self.both_ways:
            return exploded.select(*self.baskets.keys, *columns_a, *ARRAY_COLUMNS)
        return (
            exploded.select("*", *columns_a)
            .filter(sorts_after(col("highest"), movie_a))
            .select(
                *self.baskets.keys,
                movie_a,
                *value_columns,
                *cells_after(movie_a, position),
            )
        )

    def _expanded(self, stripes: DataFrame) -> DataFrame:
        scalar_columns = stripes.drop(*ARRAY_COLUMNS).columns
        # Stripes are never empty; inline_outer stops Spark evaluating each twice to check for that.
        packed = stripes.select(*scalar_columns, inline_outer(zip_entries()))
        co_occurrences = packed.select(
            *scalar_columns, *self.packing.unpack("b", *map(col, ARRAY_COLUMNS))
        )
        return (
            co_occurrences.filter(~equal_null(*PAIR_KEY))
            if self.both_ways
            else co_occurrences
        )


def _split_by_work(cells: DataFrame, basket_keys: Sequence[str]) -> KeySplit:
    """Shard movies by stripe count or total stripe length, whichever requires more tasks.

    Stripe length is estimated as the number of other movies in the basket.
    """
    limits = Limits.of(cells.sparkSession)
    min_hot_stripes = min(
        limits.hot_key_rows, limits.pairs_per_task // limits.chunk_rows
    )
    stripe_keys = cells.select(*basket_keys, col("movie_id").alias("movie_a"))
    sample, stride = sample_for_key_sizes(
        stripe_keys, stripe_keys.columns, min_hot_stripes
    )
    stripe_lengths = sample.groupBy(*basket_keys).agg(
        ((count("*") - 1) * stride).alias("length")
    )
    load = greatest(
        count("*") / limits.hot_key_rows, F.sum("length") / limits.pairs_per_task
    )
    key_sizes = (
        sample.join(stripe_lengths, list(basket_keys))
        .groupBy("movie_a")
        .agg(count("*").alias("count"), (load * stride).alias("load"))
    )
    return KeySplit.of_sizes(key_sizes, stride, ["movie_a"], basket_keys)


def _join_across_chunks(
    chunks: DataFrame, basket_split: KeySplit, n_partitions: int
) -> DataFrame:
    """Join each entry of a hot basket, as ``own``, to the packed lists of its other chunks."""
    join_keys = [*basket_split.keys, basket_split.shard, "_other_chunk"]
    hot_chunks = basket_split.hot_rows(chunks)
    chunk_entries = hot_chunks.select(
        *basket_split.group_columns, zip_entries().alias("entries")
    )
    other_chunks = hot_chunks.withColumnRenamed(basket_split.shard, "_other_chunk")
    left = (
        replace(basket_split, shard="_other_chunk")
        .replicate(chunk_entries)
        .repartition(n_partitions, *join_keys)
    )
    right = basket_split.replicate(other_chunks).repartition(n_partitions, *join_keys)
    return (
        left.join(right.hint("merge"), join_keys)
        .filter(col(basket_split.shard) != col("_other_chunk"))
        .withColumn("own", explode_outer("entries"))
    )
