"""Tests that each breadth-first search iteration does work proportional to its frontier."""

from contextlib import contextmanager

from reelkin.graph import walks
from reelkin.scaling.edges import edges_by


def test_shortest_paths_expands_each_movie_once(table, monkeypatch):
    frontiers = []

    @contextmanager
    def spy_edges_by(*args, **kwargs):
        with edges_by(*args, **kwargs) as expand:

            def record_and_expand(frontier):
                frontiers.append(sorted(row.movie_id for row in frontier.collect()))
                return expand(frontier)

            yield record_and_expand

    monkeypatch.setattr(walks, "edges_by", spy_edges_by)
    edges = table(
        "movie_id bigint, neighbour_id bigint", [(0, 1), (0, 2), (1, 3), (2, 3), (3, 0)]
    )
    walks.shortest_paths(edges, table("movie_id bigint", [(0,)]))
    assert frontiers == [[0], [1, 2], [3]]
