"""Tests for graph jobs against reference computations on small graphs."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from reelkin.graph.cores import k_core
from reelkin.graph.walks import shortest_paths
from reelkin.plans import shared_sql
from reelkin.sources.tables import read_table
from tests.comparing import as_tuples, assert_rows_equal, run_sql

pytestmark = pytest.mark.side_by_side


def load_rating_edges(data_dir):
    query = f"WITH {shared_sql.FINITE_RATINGS_CTE} SELECT DISTINCT user_id, movie_id FROM finite"
    return as_tuples(run_sql(data_dir, query))


def count_degrees(edges):
    return Counter(user for user, _ in edges), Counter(movie for _, movie in edges)


def modularity(edges, communities):
    total_volume = 2 * sum(weight for *_, weight in edges)
    volumes = defaultdict(float)
    for a, b, weight in edges:
        volumes[communities[a]] += weight
        volumes[communities[b]] += weight
    internal_weight = sum(
        2 * weight for a, b, weight in edges if communities[a] == communities[b]
    )
    return internal_weight / total_volume - sum(
        (volume / total_volume) ** 2 for volume in volumes.values()
    )


@pytest.mark.parametrize("length", [0, 4, 9])
def test_shortest_paths_respects_edge_direction(table, length):
    chain = list(pairwise(range(length + 1)))
    edges = table(
        "movie_id bigint, neighbour_id bigint", [*chain, (length, 0), (50, 0)]
    )
    actual = shortest_paths(edges, table("movie_id bigint", [(0,)]))
    assert_rows_equal(
        actual, [(0, 0, None), *((movie, movie, parent) for parent, movie in chain)]
    )


def test_k_core_iteratively_prunes_dangling_path(table):
    core_edges = [(user, movie, 3.0) for user in (-1, -2) for movie in (0, -1)]
    path_edges = [(user, movie, 3.0) for user in range(9) for movie in (user, user + 1)]
    actual = k_core(table("ratings", core_edges + path_edges), min_links=2)
    movies = [("movie", -1, 2, 2), ("movie", 0, 2, 3)]
    assert_rows_equal(actual, [*movies, ("user", -1, 2, 2), ("user", -2, 2, 2)])
