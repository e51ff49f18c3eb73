"""Tests for rating models against their defining equations and held-out ratings."""

from collections import defaultdict

import numpy as np
import pytest

from reelkin.models.blocks import Block, HalfStep
from reelkin.models.factors import (
    FactorSettings,
    RatingMatrix,
    fit_factors,
    side_vectors,
)
from reelkin.operators.anchor import find_nearest_by_features
from reelkin.plans import shared_sql
from reelkin.plans.vectors import approx_vector_neighbours
from reelkin.sources.tables import read_table
from tests.building import get_executed_plan, make_session_with_limits
from tests.comparing import as_tuples, assert_rows_equal, run_sql

pytestmark = pytest.mark.side_by_side

# The rating is 5 when the user and movie IDs have the same parity, and 1 otherwise.
LOW_RANK_RATINGS = [
    (u, m, 5 if u % 2 == m % 2 else 1) for u in range(40) for m in range(20)
]

FAST_SETTINGS = FactorSettings(iterations=5)

# These limits split the sample ratings into several blocks and make many users and movies hot keys.
BLOCK_SPLIT_LIMITS = {"ratings_per_block": 2000, "hot_key_rows": 40}


def load_finite_ratings(data_dir):
    query = f"WITH {shared_sql.FINITE_RATINGS_CTE} SELECT user_id, movie_id, rating FROM finite"
    return as_tuples(run_sql(data_dir, query))


def load_movie_vectors(data_dir):
    rows = as_tuples(
        run_sql(data_dir, f"WITH {shared_sql.VALID_VECTORS_CTE} SELECT * FROM usable")
    )
    return {movie: np.array(features) for movie, features in rows}


def split_user_movie_factors(factors):
    by_side = {"user": {}, "movie": {}}
    for side, entity_id, features in as_tuples(
        factors.select("side", "entity_id", "features")
    ):
        by_side[side][entity_id] = np.array(features)
    return by_side["user"], by_side["movie"]


def solve_ridge(rows, vectors):
    """Return the rating count and exact ridge solution for each key in the first column."""
    grouped = defaultdict(list)
    for key, other_id, rating in rows:
        if other_id in vectors:
            grouped[key].append((vectors[other_id], rating))
    solutions = {}
    for key, observations in grouped.items():
        y, r = map(np.array, zip(*observations, strict=True))
        solutions[key] = len(r), np.linalg.solve(
            y.T @ y + 0.01 * len(r) * np.eye(20), y.T @ r
        )
    return solutions


def rmse(rows, users, movies):
    return np.sqrt(
        np.mean([(users[u] @ movies[m] - rating) ** 2 for u, m, rating in rows])
    )


def assert_is_least_squares_fit(rows, factors):
    users, movies = split_user_movie_factors(factors)
    assert users.keys() == {user for user, _, _ in rows}
    assert movies.keys() == {movie for _, movie, _ in rows}
    for user, (_, expected) in solve_ridge(rows, movies).items():
        assert np.linalg.norm(users[user] - expected) <= 1e-5 * np.linalg.norm(expected)


def test_fit_recovers_low_rank_structure(table):
    factors = fit_factors(table("ratings", LOW_RANK_RATINGS))
    nearest = find_nearest_by_features(
        side_vectors(factors, "movie"), 2, 10, include_anchor=True
    )
    assert {row.movie_id for row in nearest.collect()} == set(range(0, 20, 2))


def test_hot_key_does_not_overfill_blocks_and_iterations_shuffle_only_vectors(spark):
    session = make_session_with_limits(spark, ratings_per_block=1000, hot_key_rows=500)
    ratings = session.range(6000).selectExpr(
        "id div 3 AS user_id",
        "if(id % 3 = 0, 0, id % 500 + 1) AS movie_id",
        "3d AS rating",
    )
    with RatingMatrix(ratings) as matrix:
        parts = matrix.blocks["movie"].toArrow()
        step = HalfStep(n_blocks=6, rank=4, regularisation=0.01, confidence=None)
        plan = get_executed_plan(
            matrix.half_step("movie", step, matrix.start("user", step, seed=1))
        )
    assert "hashpartitioning(block" not in plan
    for block in (Block.from_parts(parts[index : index + 1]) for index in range(6)):
        assert sum(n.sum() for _, _, n, _ in block.cells) < 1000


def test_no_block_receives_or_sends_more_vectors_than_the_limit(spark):
    df = make_session_with_limits(spark, vectors_per_block=500).range(2000)
    ratings = df.selectExpr("id AS user_id", "id % 100 AS movie_id", "3d AS rating")
    with RatingMatrix(ratings) as matrix:
        for parts in (side.toArrow() for side in matrix.blocks.values()):
            for block in (
                Block.from_parts(parts[n : n + 1]) for n in range(len(parts))
            ):
                assert max(len(block.others), len(block.routes[0])) <= 500


def test_extreme_ratings_produce_finite_vectors(table):
    rows = [(1, 10, 1e17), (1, 11, 1e17), (2, 12, 3.0)]
    users, movies = split_user_movie_factors(
        fit_factors(table("ratings", rows), FAST_SETTINGS)
    )
    assert [users[u] @ movies[m] for u, m, _ in rows] == pytest.approx(
        [1e17, 1e17, 3], rel=0.01
    )


def test_fit_is_independent_of_partitioning(spark, sample_data):
    ratings = read_table(spark, sample_data, "ratings")
    expected = as_tuples(fit_factors(ratings, FAST_SETTINGS))
    assert_rows_equal(
        fit_factors(ratings.repartition(5, "rated_at"), FAST_SETTINGS),
        expected,
        tolerance=1e-5,
    )


def reference_recommendations(rows, users, movies):
    rated = {row[:2] for row in rows}
    recommendations = []
    for user, x in users.items():
        unrated = sorted(
            (-(x @ y), m) for m, y in movies.items() if (user, m) not in rated
        )
        recommendations += [
            (user, n + 1, movie, -neg_score)
            for n, (neg_score, movie) in enumerate(unrated[:10])
        ]
    return recommendations


def check_neighbours_and_get_recall(actual, vectors):
    """Validate (ID, neighbour ID, cosine) rows and return recall@10."""
    normalised = {key: x / np.linalg.norm(x) for key, x in vectors.items() if x.any()}
    matrix = np.array(list(normalised.values()))
    cutoffs = {
        key: np.partition(matrix @ vector, -11)[-11]
        for key, vector in normalised.items()
    }
    assert len({(key, other) for key, other, _ in actual if key != other}) == 10 * len(
        normalised
    )
    assert np.allclose(
        [row[2] for row in actual],
        [normalised[a] @ normalised[b] for a, b, _ in actual],
    )
    return np.mean([cosine >= cutoffs[key] - 1e-6 for key, _, cosine in actual])


def test_approx_vector_neighbours_reaches_90_percent_recall(spark, larger_data):
    actual = as_tuples(approx_vector_neighbours(spark, larger_data).drop("place"))
    assert (
        0.9
        <= check_neighbours_and_get_recall(actual, load_movie_vectors(larger_data))
        < 1
    )
