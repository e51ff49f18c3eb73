"""K-core filtering of the user-movie rating graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from reelkin.operators.ratings import get_distinct_interactions, union_users_and_movies
from reelkin.scaling.edges import rating_edges
from reelkin.sources.scratch import checkpoint


def k_core(ratings: DataFrame, min_links: int = 10) -> DataFrame:
    """Return the users and movies of the largest subgraph with all degrees at least ``min_links``.

    Low-degree users and movies are pruned alternately until convergence. Only the vertex sets
    shrink; the edge table is never rewritten.
    """
    edges = checkpoint(get_distinct_interactions(ratings))

    def filter_by_degree(key: str, active_edges: DataFrame) -> DataFrame:
        degrees = active_edges.groupBy(key).agg(count("*").alias("core_links"))
        return degrees.filter(col("core_links") >= min_links)

    def with_degree(key: str, core: DataFrame) -> DataFrame:
        return core.join(edges.groupBy(key).agg(count("*").alias("all_links")), key)

    with rating_edges(edges) as (join_on_movie, join_on_user):
        movies = checkpoint(filter_by_degree("movie_id", edges))
        previous_count, current_count = None, movies.count()
        while current_count != previous_count:
            users = filter_by_degree("user_id", join_on_movie(movies))
            movies = checkpoint(filter_by_degree("movie_id", join_on_user(users)))
            previous_count, current_count = current_count, movies.count()
        users = checkpoint(filter_by_degree("user_id", join_on_movie(movies)))
    return union_users_and_movies(
        with_degree("user_id", users), with_degree("movie_id", movies)
    )
