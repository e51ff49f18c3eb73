"""Tests for k-means clustering and other genre-based models."""

import numpy as np
import pytest

from reelkin.models.content import predict_genres_from_vectors
from reelkin.models.kmeans import ClusterSettings, fit_centres, weighted_points
from reelkin.operators.catalog import build_genre_vocabulary
from reelkin.plans import clusters, shared_sql, vectors
from reelkin.sources.tables import read_table
from tests.comparing import as_tuples, assert_is_converged, assert_rows_equal, run_sql

pytestmark = pytest.mark.side_by_side


def load_genre_sets(data_dir):
    query = f"WITH {shared_sql.CATALOG_CTE} SELECT movie_id, genres FROM catalog"
    return dict(as_tuples(run_sql(data_dir, query)))


def multi_hot_encode(genre_sets, vocabulary):
    return np.array(
        [[genre in genres for genre in vocabulary] for genres in genre_sets.values()],
        dtype=float,
    )


def make_points_table(table, points):
    return table("features array<double>", [(point,) for point in points])


@pytest.mark.parametrize("distinct", [[], [[]], [[0, 0, 0], [0, 0, 1]]])
def test_kmeans_returns_distinct_points_when_fewer_than_k(table, distinct):
    assert (
        fit_centres(weighted_points(make_points_table(table, distinct * 5))) == distinct
    )


def test_kmeans_returns_k_centres_when_outliers_dominate_initialisation(table):
    points = [[0.0], [0.001], [1.0], [1e3], [1e6], [1e9], [1e12]]
    centres = fit_centres(
        weighted_points(make_points_table(table, points)), ClusterSettings(6)
    )
    assert centres == [[0.0005], *points[2:]]


def test_kmeans_is_independent_of_partitioning(table):
    df = make_points_table(
        table, np.random.default_rng(1).integers(0, 2, (400, 9)).tolist()
    )
    first, second = (fit_centres(weighted_points(df.repartition(n))) for n in (1, 7))
    assert first == second


def test_fits_four_centres_to_sample_catalog(spark, sample_data):
    vocabulary = build_genre_vocabulary(read_table(spark, sample_data, "movies"))
    flags = multi_hot_encode(load_genre_sets(sample_data), vocabulary)
    centres = np.array(
        [c for _, c in as_tuples(clusters.fit_genre_centres(spark, sample_data))]
    )
    cost = ((flags[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum()
    assert set(assert_is_converged(flags, centres, cost)) == {0, 1, 2, 3}


def test_kmeans_converges_for_each_cluster_count(spark, odd_data):
    genre_sets = load_genre_sets(odd_data)
    flags = multi_hot_encode(
        genre_sets,
        sorted({genre for genres in genre_sets.values() for genre in genres}),
    )
    fits = as_tuples(clusters.choose_cluster_count(spark, odd_data))
    assert [(k, len(centres)) for k, _, centres, _ in fits] == [
        (k, k) for k in (1, 2, 4, 8, 16)
    ]
    assert fits[0][2] == [pytest.approx(flags.mean(axis=0))]
    for _, wssse, centres, sizes in fits:
        assignments = assert_is_converged(flags, centres, wssse)
        assert sizes == np.bincount(assignments, minlength=len(centres)).tolist()
        assert wssse <= fits[0][1]


def test_cold_start_vectors_match_ridge_solution(either_session, odd_data):
    genre_sets = load_genre_sets(odd_data)
    targets = dict(
        as_tuples(run_sql(odd_data, f"WITH {shared_sql.VALID_VECTORS_CTE} FROM usable"))
    )
    flags = multi_hot_encode(
        genre_sets,
        sorted({genre for genres in genre_sets.values() for genre in genres}),
    )
    inputs = dict(
        zip(genre_sets, np.hstack([flags, np.ones((len(flags), 1))]), strict=True)
    )
    x, y = (
        np.array([rows[m] for m in genre_sets if m in targets])
        for rows in (inputs, targets)
    )
    w = np.linalg.solve(x.T @ x + np.eye(x.shape[1]), x.T @ y)
    expected = [
        (movie, (inputs[movie] @ w).tolist())
        for movie in genre_sets
        if movie not in targets
    ]
    assert_rows_equal(vectors.cold_start_vectors(either_session, odd_data), expected)


def test_genre_predictions_outperform_majority_class_baseline(spark, larger_data):
    genre_sets = load_genre_sets(larger_data)
    valid_vectors = dict(
        as_tuples(
            run_sql(larger_data, f"WITH {shared_sql.VALID_VECTORS_CTE} FROM usable")
        )
    )
    train_labels = [
        genre
        for movie in valid_vectors
        if movie % 5
        for genre in genre_sets.get(movie, [])
    ]
    majority_class = max(set(train_labels), key=train_labels.count)
    to_predict = (
        movie for movie in valid_vectors if movie % 5 == 0 or not genre_sets.get(movie)
    )
    roles = {
        movie: "test" if genre_sets.get(movie) else "untagged" for movie in to_predict
    }

    actual = as_tuples(vectors.predict_missing_genres(spark, larger_data))
    assert {movie: role for movie, role, _ in actual} == roles
    assert {genre for _, _, genre in actual} <= set(train_labels)
    gains = [
        (g in genre_sets[m]) - (majority_class in genre_sets[m])
        for m, role, g in actual
        if role == "test"
    ]
    assert np.mean(gains) >= 0.1


@pytest.mark.parametrize("genre", ["Spy", None])
def test_prediction_is_constant_with_at_most_one_training_genre(table, genre):
    movies = table("movies", [(1, None, genre), (5, None, "Fable")])
    movie_vectors = table(
        "movie_vectors", [(movie, [1.0, movie]) for movie in (1, 5, 6)]
    )
    actual = predict_genres_from_vectors(movies, movie_vectors, width=2).filter(
        "movie_id > 1"
    )
    assert_rows_equal(actual, [(5, "test", genre), (6, "untagged", genre)])
