"""Tests that factor models with more blocks than cores limit disk usage without changing results."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from reelkin.models.blocks import (
    Block,
    HalfStep,
    _gather_vectors,
    _pack_messages,
    messages_for,
)
from reelkin.models.factors import (
    FactorSettings,
    RatingMatrix,
    fine_tune_movie_vectors,
    fit_factors,
)
from tests.building import make_session_with_limits, make_table
from tests.comparing import as_tuples, assert_rows_equal

# User 0 and movie 0 are hot keys.
SKEWED_RATINGS = [(n // 3, n * n % 37 * (n % 3), n % 9 / 2 + 1) for n in range(340)]
SKEWED_RATINGS += [(0, movie, 3.0) for movie in range(60)]


def assert_waves_match_single_pass(spark, fit):
    wave_session = make_session_with_limits(
        spark, ratings_per_block=100, hot_key_rows=30
    )
    expected, actual = (
        fit(make_table(session, "ratings", SKEWED_RATINGS))
        for session in (spark, wave_session)
    )
    assert_rows_equal(actual, as_tuples(expected), tolerance=1e-7)


@pytest.mark.side_by_side
def test_waves_match_single_pass_for_warm_start(spark):
    vectors = [*enumerate(np.random.default_rng(0).normal(size=(80, 4)))]

    def fit(ratings):
        initial_vectors = make_table(ratings.sparkSession, "movie_vectors", vectors)
        return fine_tune_movie_vectors(ratings, initial_vectors, iterations=2)

    assert_waves_match_single_pass(spark, fit)


@pytest.mark.side_by_side
def test_waves_match_single_pass_for_implicit_feedback(spark):
    settings = FactorSettings(rank=4, iterations=2, confidence=10.0)
    assert_waves_match_single_pass(
        spark, lambda ratings: fit_factors(ratings, settings)
    )


@pytest.mark.side_by_side
def test_waves_match_single_pass_for_per_group_models(spark):
    def fit(ratings):
        grouped = ratings.withColumn("cluster_id", ratings["movie_id"] % 3)
        return fit_factors(
            grouped, FactorSettings(rank=4, iterations=2), ["cluster_id"]
        )

    assert_waves_match_single_pass(spark, fit)


def test_task_deduplicates_vectors_across_destination_blocks():
    keys, n_blocks = 8 * np.arange(1, 30_001), 8
    key_rows = pa.table({"key": keys, "n": 0 * keys + n_blocks, "lot": keys})
    src_keys = np.repeat(keys, n_blocks)
    dst_keys = np.tile(np.arange(1, n_blocks + 1), len(keys))
    ratings = pa.table(
        {
            "key": src_keys,
            "other": dst_keys,
            "n": 0 * src_keys + 1,
            "total": 0 * src_keys + 3.0,
        }
    )
    block = Block.of(
        pa.concat_tables([key_rows, ratings], promote_options="default"), n_blocks
    )
    step = HalfStep(n_blocks, rank=20, regularisation=0.01, confidence=None)
    deferred = replace(step, defers=True).start(block, seed=1)
    assert deferred.nbytes < 1.25 * len(keys) * 20 * 8

    messages = pa.Table.from_batches(
        messages_for(deferred.to_batches(), range(5, 8, 8), rank=20)
    )
    assert set(messages["block"].to_pylist()) == {5}
    assert np.array_equal(
        _gather_vectors(messages, keys, 20),
        _gather_vectors(step.start(block, seed=1), keys, 20),
    )


def test_hot_key_partial_sums_omit_redundant_symmetric_entries():
    keys = np.arange(1, 51)
    hot_keys = -np.arange(51, 151)
    key_rows = pa.table({"key": keys, "n": 0 * keys + len(hot_keys), "lot": keys})
    src_keys = np.repeat(keys, len(hot_keys))
    dst_keys = np.tile(hot_keys, len(keys))
    ratings = pa.table(
        {
            "key": src_keys,
            "other": dst_keys,
            "n": 0 * src_keys + 1,
            "total": 0 * src_keys + 3.0,
        }
    )
    block = Block.of(
        pa.concat_tables([key_rows, ratings], promote_options="default"), 1
    )
    messages = HalfStep(1, rank=20, regularisation=0.01, confidence=None).start(
        block, seed=1
    )
    assert messages.nbytes < 0.6 * len(hot_keys) * 20 * 21 * 8


def test_block_construction_peak_memory_stays_close_to_input_size():
    keys = np.arange(1, 20_001)
    rng = np.random.default_rng(0)
    key_rows = pa.table({"key": keys, "n": 0 * keys + 10, "lot": keys})
    src_keys = np.repeat(keys, 10)
    dst_keys = rng.integers(1, 50_000, 10 * len(keys))
    ratings = pa.table(
        {
            "key": src_keys,
            "other": dst_keys,
            "n": 0 * src_keys + 1,
            "total": 0 * src_keys + 3.0,
        }
    )
    rows = pa.concat_tables([key_rows, ratings], promote_options="default")
    tracemalloc.start()
    try:
        block = Block.of(rows, 8)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.4 * rows.nbytes
    assert sum(n.sum() for _, _, n, _ in block.cells) == len(ratings)


@pytest.mark.side_by_side
@pytest.mark.parametrize("confidence", [None, 10.0])
def test_multiple_blocks_per_task_produce_same_factors(spark, confidence):
    multi_block_session = make_session_with_limits(
        spark, vectors_per_block=70, hot_key_rows=30
    )
    settings = FactorSettings(rank=4, iterations=2, confidence=confidence)
    rating_dfs = (
        make_table(session, "ratings", SKEWED_RATINGS)
        for session in (spark, multi_block_session)
    )
    expected, actual = (fit_factors(df, settings) for df in rating_dfs)
    assert_rows_equal(actual, as_tuples(expected), tolerance=1e-7)


@pytest.mark.side_by_side
def test_movie_vector_is_sent_once_per_task(spark):
    df = make_session_with_limits(spark, vectors_per_block=1000).range(12_000)
    ratings = df.selectExpr(
        "id div 6 user_id", "pmod(hash(id), 300) movie_id", "3d rating"
    )
    step = HalfStep(n_blocks=12, rank=20, regularisation=0.01, confidence=None)
    with RatingMatrix(ratings) as matrix:
        messages = matrix.start("movie", step, seed=1).toArrow()
    assert messages["values"].nbytes < 3 * 300 * 20 * 8


def test_message_values_are_compressed_losslessly():
    values = np.random.default_rng(0).normal(size=(500, 20))
    values[0, :6] = [-0.0, 5e-324, 1.7e308, np.inf, -np.inf, np.nan]
    keys = np.arange(1, 501)
    messages = pa.Table.from_batches(_pack_messages(keys // 250, keys, values))
    assert messages["values"].nbytes < 0.93 * values.nbytes
    assert _gather_vectors(messages, keys, 20).tobytes() == values.tobytes()
