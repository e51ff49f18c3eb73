"""Tests that co-ratings are shuffled in a compact, lossless encoding."""

from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from reelkin.operators.neighbours import blend_with_genres, with_vector_cosine
from reelkin.operators.similarity import (
    pair_stats,
    pearson_pairs,
    build_rating_versions,
)
from reelkin.plans import updates
from reelkin.plans.pairs import all_pair_similarities
from tests.building import (
    get_executed_plan,
    make_session_with_limits,
    make_table,
    to_arrow,
)
from tests.comparing import assert_rows_equal
from tests.test_disk_use import (
    measure_bytes_added,
    measure_peak_bytes,
    get_scratch_file_sizes,
)
from tests.test_similarity import TOY_ROWS, brute_force_similarities

N_CO_RATINGS = 100 * (100 * 99 // 2)


def make_long_histories(n_movies):
    """Generate ratings for 100 users who each rate 100 movies."""
    rng = np.random.default_rng(0)
    return [
        (user, movie, rng.integers(1, 11) / 2)
        for user in range(100)
        for movie in 997 * rng.choice(n_movies, 100, replace=False)
    ]


def measure_bytes_per_co_rating(spark, operator):
    session = make_session_with_limits(spark, pairs_per_task=12_000)
    before = get_scratch_file_sizes(spark)
    # Keep a reference to the result so that Spark does not clean up its shuffle files.
    result = operator(make_table(session, "ratings", make_long_histories(2000)))
    checksum = result.selectExpr("bit_xor(xxhash64(*))")
    checksum.collect()
    return measure_bytes_added(spark, before) / N_CO_RATINGS


def test_pair_stats_shuffles_under_4_bytes_per_co_rating(spark):
    assert measure_bytes_per_co_rating(spark, pair_stats) < 4


@pytest.mark.parametrize("chunk_rows", [8, 100])
def test_packing_preserves_extreme_ids_and_rare_ratings(spark, chunk_rows):
    boundary_ids = [
        sign * 2**bits + n for bits in (26, 32, 58) for sign in (1, -1) for n in (-1, 0)
    ]
    movies = [-(2**63), -1, 0, 1, 2**63 - 1, *boundary_ids]
    rng = np.random.default_rng(0)
    rows = [
        (user, movie, 4.0 if rng.random() < 0.6 else rng.normal())
        for user in range(25)
        for movie in rng.choice(movies, user + 1).tolist()
    ]
    ratings = make_table(
        make_session_with_limits(spark, chunk_rows=chunk_rows), "ratings", rows
    )
    assert_rows_equal(
        pair_stats(ratings), [row[:-1] for row in brute_force_similarities(rows)]
    )


def test_pearson_does_not_shuffle_extra_values_per_co_rating(spark):
    assert measure_bytes_per_co_rating(spark, pearson_pairs) < 5


def test_all_pairs_table_uses_zstd_compression(spark, tmp_path):
    pq.write_table(to_arrow("ratings", TOY_ROWS), tmp_path / "ratings.parquet")
    actual = all_pair_similarities(spark, str(tmp_path))
    assert {name.split(".")[-2] for name in actual.inputFiles()} == {"zstd"}
    assert_rows_equal(actual, brute_force_similarities(TOY_ROWS))


def test_rating_versions_share_one_co_rating_shuffle(spark):
    session = make_session_with_limits(spark, pairs_per_task=12_000)
    rows = make_long_histories(2000)
    versions = build_rating_versions(
        *(make_table(session, "ratings", data) for data in (rows, rows[50:]))
    )
    peak = measure_peak_bytes(
        spark, lambda: [pair_stats(version, 5) for version in versions]
    )
    assert peak < 5 * N_CO_RATINGS


@pytest.mark.parametrize("min_common", [1, 3])
def test_pair_stats_are_aggregated_per_version(either_session, min_common):
    tables = TOY_ROWS, [*TOY_ROWS[2:], TOY_ROWS[5], (9, 101, 2.0), (9, 102, 0.0)]
    versions = build_rating_versions(
        *(make_table(either_session, "ratings", rows) for rows in tables)
    )
    for version, rows in zip(versions, tables, strict=True):
        expected = [
            row[:-1] for row in brute_force_similarities(rows) if row[2] >= min_common
        ]
        assert_rows_equal(pair_stats(version, min_common), expected)


def make_catalog(session, n_movies):
    rows = [(997 * n, None, f"kind {n % 5}|mood {n % 7}") for n in range(n_movies)]
    return make_table(session, "movies", rows)


def test_blending_does_not_shuffle_pairs_outside_top_k(spark):
    def blend(ratings):
        return blend_with_genres(ratings, make_catalog(ratings.sparkSession, 2000))

    assert measure_bytes_per_co_rating(spark, blend) < 9


def test_refresh_prunes_timestamps_and_event_ids_before_pairing(spark, odd_data):
    neighbours_spy = mock.Mock(wraps=updates.co_rater_neighbours)
    with mock.patch.object(updates, "co_rater_neighbours", neighbours_spy):
        updates.refresh_neighbour_lists(spark, odd_data)
    assert neighbours_spy.call_args.args[0].columns == ["movie_id", "user_id", "rating"]


def wide_shuffle_session(spark):
    """Return a session with no broadcasts and 200 shuffle partitions to mimic a large cluster."""
    session = make_session_with_limits(spark, broadcast_bytes=0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "200")
    return session


def test_vectors_are_not_shuffled_once_per_pair(spark):
    session = wide_shuffle_session(spark)
    vectors = np.random.default_rng(0).normal(size=(200, 20))
    pairs = session.range(10_000).selectExpr(
        "id div 100 AS movie_a", "100 + id % 100 AS movie_b"
    )
    before = get_scratch_file_sizes(spark)
    scored = with_vector_cosine(
        pairs, make_table(session, "movie_vectors", [*enumerate(vectors)])
    )
    cosines = [row.vector_cosine for row in sorted(scored.collect())]
    assert measure_bytes_added(spark, before) < 60 * 10_000
    normalised = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert np.allclose(cosines, (normalised[:100] @ normalised[100:].T).ravel())


@pytest.mark.parametrize("shifts", [{}, {0: 1e12, 1: 0.1}])
def test_pearson_does_not_shuffle_ratings_for_unneeded_medians(spark, shifts):
    session = make_session_with_limits(spark, broadcast_bytes=1000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    ratings = np.random.default_rng(0).integers(1, 11, (100, 12)) / 2
    rows = [
        (user, movie, r + shifts.get(movie, 0))
        for (movie, user), r in np.ndenumerate(ratings)
    ]
    actual = pearson_pairs(make_table(session, "ratings", rows)).drop("shrunk")
    assert "SortMergeJoin" not in get_executed_plan(actual)
    expected = np.ndenumerate(np.corrcoef(ratings))
    assert_rows_equal(actual, [(a, b, 12, corr) for (a, b), corr in expected if a < b])
