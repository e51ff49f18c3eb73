"""Tests for co-rater similarity against hand-computed values and a brute-force reference."""

import math
import random
from collections import defaultdict
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from reelkin.operators.anchor import (
    compute_anchor_similarities,
    lookup_movie,
    find_nearest_by_features,
    find_nearest_by_ratings,
)
from reelkin.operators.catalog import attach_titles, attach_titles_to_top_k
from reelkin.operators.estimates import (
    find_high_column_cosines,
    sample_heavy_raters,
    estimate_pair_similarities,
)
from reelkin.operators.pair_rows import filter_pairs_by_movie
from reelkin.operators.ratings import count_users
from reelkin.operators.similarity import (
    compute_stats_for_pairs,
    with_pair_cosine,
    pair_stats,
    pearson_pairs,
)
from reelkin.operators.stripes import Stripes
from reelkin.plans import genres, genres_sql, pairs, pairs_sql
from reelkin.sources.tables import read_table
from tests.building import get_executed_plan, make_session_with_limits, make_table
from tests.comparing import as_tuples, assert_rows_equal, run_sql

pytestmark = pytest.mark.side_by_side

# Ratings for three users, as {user_id: {movie_id: rating}}.
TOY_RATINGS = {
    1: {100: 4, 101: 3, 102: 4, 103: 5},
    2: {101: 2, 102: 4.5, 103: 4, 105: 3.5, 107: 2.5},
    3: {100: 5, 106: 3, 109: 2, 110: 4},
}
TOY_ROWS = [
    (user, *entry) for user, ratings in TOY_RATINGS.items() for entry in ratings.items()
]

SIMILARITY_COLUMNS = ["movie_a", "movie_b", "n_common", "cosine"]

rating_rows = st.lists(
    st.tuples(
        st.sampled_from([1, 1, 2, 3, 2**40]),
        st.integers(-2, 9),
        st.sampled_from([0.0, -1.0, 0.5, 3.3, 5.0, None, math.nan, math.inf]),
    ),
    min_size=15,
    max_size=70,
)


def brute_force_similarities(rows):
    """Compute movie pair statistics and cosines by self-joining finite ratings on user."""
    valid_rows = [row for row in rows if row[2] is not None and math.isfinite(row[2])]
    pair_terms = defaultdict(list)
    for (user, a, x), (other_user, b, y) in product(valid_rows, valid_rows):
        if user == other_user and a < b:
            pair_terms[a, b].append((1, x * y, x * x, y * y))
    sums = {
        pair: list(map(sum, zip(*terms, strict=True)))
        for pair, terms in pair_terms.items()
    }
    return [
        (
            *pair,
            n,
            dot,
            sq_a,
            sq_b,
            dot / math.sqrt(sq_a * sq_b) if sq_a * sq_b else None,
        )
        for pair, (n, dot, sq_a, sq_b) in sums.items()
    ]


def test_norms_include_only_co_raters(table):
    ratings = table("ratings", TOY_ROWS)
    scored = with_pair_cosine(pair_stats(ratings)).checkpoint()
    assert_rows_equal(
        scored.filter("n_common > 1"),
        [
            (101, 102, 2, 21, 13, 36.25, 0.967372),
            (101, 103, 2, 23, 13, 41, 0.996241),
            (102, 103, 2, 38, 36.25, 41, 0.985684),
        ],
        tolerance=1e-6,
    )
    assert_rows_equal(scored.filter("n_common = 1").select("cosine"), [(1.0,)] * 16)
    assert filter_pairs_by_movie(scored, 102).count() == 5
    assert_rows_equal(count_users(ratings), [(3,)])


def test_duplicate_zero_and_negative_ratings_are_included(table):
    rows = [
        (1, 10, 4),
        (1, 10, 2),
        (1, 20, 3),
        (2, 30, 0),
        (2, 40, 5),
        (3, 50, -2),
        (3, 60, 4),
    ]
    scored = with_pair_cosine(pair_stats(table("ratings", [*rows, (4, 70, 5)]))).select(
        SIMILARITY_COLUMNS
    )
    assert_rows_equal(
        scored, [(10, 20, 2, 0.948683), (30, 40, 1, None), (50, 60, 1, -1)], 1e-6
    )


@settings(max_examples=5)
@given(rows=rating_rows)
def test_pair_stats_match_brute_force_when_users_and_movies_are_split(spark, rows):
    ratings = make_table(
        make_session_with_limits(spark, chunk_rows=3, hot_key_rows=2), "ratings", rows
    )
    assert_rows_equal(
        with_pair_cosine(pair_stats(ratings)), brute_force_similarities(rows)
    )


@settings(max_examples=5)
@given(rows=rating_rows, anchor=st.integers(-2, 9), scale=st.floats(0.1, 50))
def test_anchor_similarities_match_brute_force_regardless_of_scale(
    spark, rows, anchor, scale
):
    scaled = col("rating") * when(col("movie_id") == anchor, scale).otherwise(1)
    ratings = make_table(spark, "ratings", rows).withColumn("rating", scaled)
    expected = [
        (a, b, n, cosine)
        for a, b, n, *_, cosine in brute_force_similarities(rows)
        if anchor in (a, b)
    ]
    assert_rows_equal(compute_anchor_similarities(ratings, anchor), expected)


def test_only_requested_pairs_are_aggregated(either_session):
    requested = [(101, 102), (101, 102), (100, 110), (105, 106), (1, 2)]
    requested_df = make_table(
        either_session, "movie_a bigint, movie_b bigint", requested
    )
    stats = compute_stats_for_pairs(
        make_table(either_session, "ratings", TOY_ROWS), requested_df
    )
    assert_rows_equal(
        stats,
        [
            row[:-1]
            for row in brute_force_similarities(TOY_ROWS)
            if row[:2] in requested
        ],
    )


def test_pairs_are_filtered_before_shuffle_when_list_exceeds_broadcast_limit(spark):
    session = make_session_with_limits(spark, broadcast_bytes=32)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    requested = [(101, 102), (100, 110), (105, 106), (1, 2)]
    requested_df = make_table(session, "movie_a bigint, movie_b bigint", requested)
    stats = compute_stats_for_pairs(
        make_table(session, "ratings", TOY_ROWS), requested_df
    )
    plan = get_executed_plan(stats)
    assert (
        "hashpartitioning(movie_a"
        not in plan.split("Generate inline")[1].split("posexplode")[0]
    )
    assert_rows_equal(
        stats,
        [
            row[:-1]
            for row in brute_force_similarities(TOY_ROWS)
            if row[:2] in requested
        ],
    )


def test_exploded_pairs_are_aggregated_without_shuffle(spark, sample_data):
    plan = get_executed_plan(pair_stats(read_table(spark, sample_data, "ratings")))
    assert "Exchange" not in plan[: plan.index("Generate inline")]
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in plan
    assert "PushedFilters: [IsNotNull(rating)" in plan


def test_only_anchor_pairs_are_generated(spark, sample_data):
    plan = get_executed_plan(pairs.supported_pairs_of_anchor(spark, sample_data))
    assert "Generate" not in plan and "BroadcastHashJoin" in plan
    anchor_ratings = lookup_movie(read_table(spark, sample_data, "ratings"), 231)
    assert "EqualTo(movie_id,231)" in get_executed_plan(anchor_ratings)


def test_movie_with_few_but_long_stripes_is_split(spark):
    rows = [
        (user, movie)
        for user in range(30)
        for movie in [0, *range(user * 99, user * 99 + 99)]
    ]
    rows += [(user, -1) for user in range(100, 400)]
    ratings = make_table(
        make_session_with_limits(spark, pairs_per_task=1000), "ratings", [*set(rows)]
    )
    assert_rows_equal(Stripes.of(ratings, ["user_id"]).movies.hot, [(0, 3)])


def test_pairs_per_task_stay_bounded_at_scale(table):
    stripes = Stripes.of(table("ratings", TOY_ROWS), ["user_id"])
    large_stripes = replace(stripes, baskets=replace(stripes.baskets, n_pairs=6e9))
    assert large_stripes.baskets.n_pairs / large_stripes._tasks(1) <= 3_000_000


def test_pearson_correlation_is_invariant_to_large_offset(table):
    ratings_a = [1, 2, 3, 4, 5, 4, 2.5]
    ratings_b = [1.5, 2, 4, 3, 5, 5, 1]
    rows = [(user, 1, x + 1e8) for user, x in enumerate(ratings_a)]
    actual = pearson_pairs(
        table("ratings", rows + [(user, 2, y) for user, y in enumerate(ratings_b)])
    )
    assert_rows_equal(
        actual.select("correlation"), [(np.corrcoef(ratings_a, ratings_b)[0, 1],)]
    )


def test_heavy_rater_sampling_stays_within_error_bounds(table):
    rng = np.random.default_rng(1)
    matrix = rng.integers(5, 11, (1500, 40)) / 2 * (rng.random((1500, 40)) < 0.8)
    matrix[40:, 0] = matrix[15:, 1] = 0
    ratings = table(
        "ratings", [(*index, matrix[*index]) for index in np.argwhere(matrix)]
    )
    rated_mask = (matrix > 0).astype(float)
    counts = rated_mask.T @ rated_mask
    squared_norms = (matrix**2).T @ rated_mask
    cosines = matrix.T @ matrix / np.sqrt(squared_norms * squared_norms.T)

    sampled = sample_heavy_raters(ratings, 20, heavy_movies=10).filter("weight > 0")
    n_pairs = sum(
        math.comb(n, 2) for _, n in sampled.groupBy("user_id").count().collect()
    )
    assert (
        n_pairs < np.triu(counts, 1).sum() / 3
        and sampled.filter("movie_id = 1").isEmpty()
    )
    a, b, n, cosine = zip(
        *as_tuples(estimate_pair_similarities(ratings, 20, 10)), strict=True
    )
    assert {*zip(a, b, strict=True)} == {
        *map(tuple, np.argwhere(np.triu(counts, 1) >= 20))
    }
    is_close = (abs(n / counts[a, b] - 1) <= 0.25) & (
        abs(cosine - cosines[a, b]) <= 0.02
    )
    assert is_close.mean() > 0.95 and np.mean(n == counts[a, b]) < 0.5


def test_top_k_title_lookup_filters_catalog_before_aggregating(spark, sample_data):
    top_k = make_table(spark, "movie_id bigint", [(2,), (-1,)])
    with_titles = attach_titles_to_top_k(
        top_k, read_table(spark, sample_data, "movies")
    )
    assert [row.title is None for row in with_titles.orderBy("movie_id").collect()] == [
        True,
        False,
    ]
    plan = get_executed_plan(with_titles)
    assert (
        plan.index("partial_min(title")
        < plan.index("LeftSemi")
        < plan.index("FileScan")
    )


def test_unknown_anchor_has_no_neighbours(table):
    assert find_nearest_by_ratings(table("ratings", TOY_ROWS), 231).isEmpty()
    assert find_nearest_by_features(
        table("movie_vectors", [(1, [1.0])]), 2, 10, True
    ).isEmpty()


def test_ranking_breaks_ties_by_id_and_sorts_null_cosines_last(table):
    features = [[1, 0], [2, 1e-9], [3, 4], [0, 1], [-1, 0], [0, 0], [1]]
    vectors = table(
        "movie_vectors", list(enumerate(features, start=1))[::-1]
    ).repartition(3)
    cosines = [1, 1, 0.6, 0, -1, None, None]
    expected = [(movie, movie, cosine) for movie, cosine in enumerate(cosines, start=1)]
    assert_rows_equal(
        find_nearest_by_features(vectors, 2, 10, True).drop("features"), expected, 1e-6
    )
    without_anchor = find_nearest_by_features(vectors, 2, 2, False).select(
        "place", "movie_id"
    )
    assert_rows_equal(without_anchor, [(1, 1), (2, 3)])


def test_attach_titles_preserves_row_count(table):
    movies = table("movies", [(1, "b"), (1, "B"), (1, None), (2, None)])
    with_titles = attach_titles(
        table("movie_id bigint, n int", [(1, 5), (2, 6), (3, 7)]), movies
    )
    assert_rows_equal(with_titles, [(1, "B", 5), (2, None, 6), (3, None, 7)])


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
@pytest.mark.parametrize("min_common", [2, 8])
def test_isolating_heavy_raters_preserves_all_pairs(spark, min_common, broadcast_bytes):
    rng = random.Random(3)
    sizes = [30, 30, 26, 22, 19, 15, 14, 13, *[7] * 40]
    rows = [
        (user, movie, rng.randint(0, 10) / 2)
        for user, size in enumerate(sizes)
        for movie in rng.sample(range(30), size)
    ]
    rows += [(1, 4, 1.0), (4, 9, 2.0), (4, 9, 2.0), (0, 60, 3.0)] + [(0, 61, 1.5)] * 8
    rows += [(user, movie, 4.0) for user in range(8) for movie in (70, 71)]
    limits = {
        "chunk_rows": 10,
        "pairs_per_lookup": 0,
        "broadcast_bytes": broadcast_bytes,
    }
    actual = pair_stats(
        make_table(make_session_with_limits(spark, **limits), "ratings", rows),
        min_common,
    )
    expected = [
        row[:-1] for row in brute_force_similarities(rows) if row[2] >= min_common
    ]
    assert len(expected) > 50
    assert_rows_equal(actual, expected)


def test_extreme_heavy_rater_does_not_cause_pair_explosion(spark, table):
    """Self-joining this user's ratings would generate twenty billion pairs."""
    heavy_rater_df = spark.range(200_000).select(lit(9), "id", col("id") % 5 + 1.0)
    ratings = table("ratings", TOY_ROWS).drop("rated_at").union(heavy_rater_df)
    toy_similarities = brute_force_similarities(
        TOY_ROWS + [(9, m, m % 5 + 1.0) for m in range(100, 111)]
    )
    sums = {row[:2]: row[:-1] for row in toy_similarities}

    assert_rows_equal(
        pair_stats(ratings, min_common=2), [row for row in sums.values() if row[2] >= 2]
    )
    requested = [(101, 102), (104, 108)]
    actual = compute_stats_for_pairs(
        ratings, table("movie_a bigint, movie_b bigint", requested)
    )
    assert_rows_equal(actual, [sums[pair] for pair in requested])


@pytest.mark.parametrize("sketch_size", [200, None, 60])
def test_column_cosines_are_exact_with_high_recall(spark, larger_data, sketch_size):
    exact = run_sql(larger_data, pairs_sql.EXACT_COLUMN_COSINES)
    expected = {(a, b): c for a, b, c in as_tuples(exact)}
    ratings = read_table(spark, larger_data, "ratings")
    if sketch_size is None:
        estimated = pairs.approx_column_cosine_pairs(spark, larger_data)
    else:
        estimated = find_high_column_cosines(ratings, 0.3, sketch_size)
    actual = {(a, b): c for a, b, c in as_tuples(estimated)}
    high_cosine_pairs = {pair for pair, cosine in expected.items() if cosine >= 0.35}
    assert len(high_cosine_pairs & actual.keys()) >= 0.95 * len(high_cosine_pairs) > 0
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert min(actual.values()) >= 0.3


def test_quantile_rank_error_is_within_half_a_percent(spark, larger_data):
    cosines_by_band = defaultdict(list)
    for _, _, n, *_, cosine in as_tuples(
        run_sql(larger_data, pairs_sql.ALL_PAIR_SIMILARITIES)
    ):
        if cosine is not None:
            cosines_by_band[max(low for low in (1, 2, 5, 20, 100) if low <= n)].append(
                cosine
            )
    actual = as_tuples(pairs.approx_similarity_quantiles(spark, larger_data))
    assert [row[:2] for row in actual] == sorted(
        product(cosines_by_band, (1, 10, 50, 90, 99))
    )
    for band, pct, n, cosine in actual:
        sorted_cosines = sorted(cosines_by_band[band])
        low, high = math.floor((pct - 0.5) * n / 100), math.ceil((pct + 0.5) * n / 100)
        assert n == len(sorted_cosines)
        assert (
            sorted_cosines[max(low, 1) - 1] - 1e-9
            <= cosine
            <= sorted_cosines[high - 1] + 1e-9
        )


@pytest.mark.parametrize("folder", ["larger_data", "odd_data", "empty_data"])
def test_genre_audience_estimates_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = as_tuples(run_sql(data_dir, genres_sql.EXACT_GENRE_AUDIENCE))
    actual = as_tuples(genres.approx_genre_audience(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.05, abs=2
    )
