"""Cached edge tables for repeated joins in iterative jobs."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from reelkin.scaling.limits import Limits
from reelkin.scaling.skew import KeySplit, Transform
from reelkin.sources.scratch import checkpoint


@contextmanager
def edges_by(
    edges: DataFrame, source: str, target: str, order: str
) -> Iterator[Transform]:
    """Yield a function that joins node values, one row per ``source`` node, to the edges.

    The edges are partitioned by source once, with hot keys salted, and cached until the context
    exits. Each call then shuffles only the node values. Cached partitions lost with an executor
    are recomputed from ``edges``, which should be a checkpoint or a stored table. Pass the endpoint
    with more nodes as ``order``: sorting by it improves CPU cache locality of hash table lookups.
    """
    split = KeySplit.measure(edges, [source], [target])
    # A hash join cannot spill, so scale the partition count to keep partition size bounded.
    min_partitions = math.ceil(
        split.n_rows / Limits.of(edges.sparkSession).ratings_per_block
    )
    n_partitions = max(
        min_partitions, edges.sparkSession.sparkContext.defaultParallelism
    )
    salted_edges = split.scatter(edges).repartition(n_partitions, *split.group_columns)
    salted_edges = salted_edges.sortWithinPartitions(order).persist()

    def join_node_values(values: DataFrame) -> DataFrame:
        return salted_edges.join(
            split.replicate(values).hint("shuffle_hash"), split.group_columns
        )

    try:
        # The planner only uses a cache's partitioning once the cache is materialized.
        salted_edges.count()
        yield join_node_values
    finally:
        salted_edges.unpersist()


@contextmanager
def rating_edges(cells: DataFrame) -> Iterator[tuple[Transform, Transform]]:
    """Yield :func:`edges_by` join functions, by movie and by user, for stored user-movie cells."""
    with (
        edges_by(cells, "movie_id", "user_id", order="user_id") as join_by_movie,
        edges_by(cells, "user_id", "movie_id", order="user_id") as join_by_user,
    ):
        yield join_by_movie, join_by_user


def iterate_with_checkpoints(
    state: DataFrame, step: Transform, n_iterations: int
) -> DataFrame:
    """Apply ``step`` repeatedly, checkpointing after each iteration.

    Losing an executor costs at most one iteration. All iterations also have the same plan, so they
    reuse generated code, which is several times faster than compiling one long lineage.
    """
    for _ in range(n_iterations):
        state = checkpoint(step(state))
    return state
