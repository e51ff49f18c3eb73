"""Graph traversal from source movies: random walk with restart and breadth-first search."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelkin.operators.anchor import lookup_movie
from reelkin.operators.pair_rows import LINK_KEY
from reelkin.operators.ratings import get_distinct_interactions
from reelkin.scaling.edges import edges_by, iterate_with_checkpoints, rating_edges
from reelkin.sources.scratch import checkpoint
from reelkin.sources.tables import create_empty_table

# The visited set is a growing union of frontiers, so it is checkpointed at this interval.
_FRONTIERS_PER_CHECKPOINT = 8


def random_walk(
    ratings: DataFrame, anchor: int, steps: int = 10, restart_prob: float = 0.15
) -> DataFrame:
    """Return a ``score`` for each movie reachable by a random walk with restart at the anchor.

    Each step moves from a movie to one of its raters, then to a movie that user rated. Rather than
    sampling walks, this propagates the exact probabilities along the edges. The scores sum to 1.
    """
    edges = checkpoint(get_distinct_interactions(ratings))
    if lookup_movie(edges, anchor).isEmpty():
        return create_empty_table(ratings.sparkSession, "movie_id bigint, score double")
    is_anchor = (col("movie_id") == anchor).cast("double")
    inflow = F.sum(col("mass") / col("degree"))
    degree = F.count("*").alias("degree")

    with rating_edges(edges) as (join_on_movie, join_on_user):

        def propagate(movies: DataFrame) -> DataFrame:
            users = (
                join_on_movie(movies)
                .groupBy("user_id")
                .agg(inflow.alias("mass"), degree)
            )
            mass = (1 - restart_prob) * inflow + restart_prob * is_anchor
            return (
                join_on_user(users).groupBy("movie_id").agg(mass.alias("mass"), degree)
            )

        initial = edges.groupBy("movie_id").agg(is_anchor.alias("mass"), degree)
        final = iterate_with_checkpoints(initial, propagate, steps)
    return final.filter(col("mass") > 0).select("movie_id", col("mass").alias("score"))


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return all movies reachable via directed ``edges`` from any ``movie_id`` in ``sources``.

    ``hops`` is the shortest path length, and ``via_id`` is the lowest-id predecessor on a shortest
    path. Each breadth-first iteration expands only the current frontier, and the search ends when
    no new movies are found.
    """
    initial_columns = {"hops": lit(0), "via_id": lit(None).cast("bigint")}
    visited = frontier = sources.select("movie_id").withColumns(initial_columns)
    with edges_by(
        checkpoint(edges.select(*LINK_KEY)), *LINK_KEY, order="movie_id"
    ) as expand:
        for hops in count(1):
            neighbours = (
                expand(frontier.select("movie_id"))
                .groupBy("neighbour_id")
                .min("movie_id")
            )
            unvisited = neighbours.toDF("movie_id", "via_id").join(
                visited, "movie_id", "left_anti"
            )
            frontier = checkpoint(unvisited.withColumn("hops", lit(hops)))
            if frontier.isEmpty():
                return visited
            visited = visited.unionByName(frontier)
            if hops % _FRONTIERS_PER_CHECKPOINT == 0:
                visited = checkpoint(visited.repartition("movie_id"))
