"""Tests that jobs retain little shuffle and checkpoint data beyond what their results need."""

import re
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from reelkin.models.baseline import fit_baseline
from reelkin.models.factors import (
    FactorSettings,
    RatingMatrix,
    fit_factors,
    fit_implicit_factors,
    fold_in_users,
)
from reelkin.operators.ratings import hold_out_latest
from reelkin.scaling.concurrency import run_concurrently
from reelkin.sources import runs, scratch
from reelkin.sources.scratch import get_checkpoint_root
from tests.building import get_executed_plan, make_session_with_limits, make_table


def get_scratch_file_sizes(spark):
    """Return the size in bytes of each shuffle and checkpoint file, keyed by path."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    patterns = [
        (directory, "*/shuffle_*.data") for directory in disk_manager.localDirsString()
    ]
    patterns.append((get_checkpoint_root(spark).removeprefix("file:"), "rdd-*/part-*"))
    sizes = {}
    for directory, pattern in patterns:
        for path in Path(directory).glob(pattern):
            try:
                sizes[path] = path.stat().st_size
            except FileNotFoundError:
                continue
    return sizes


def measure_bytes_added(spark, before):
    return sum(
        size
        for path, size in get_scratch_file_sizes(spark).items()
        if path not in before
    )


def measure_peak_bytes(spark, job):
    """Return the peak bytes a job adds to disk, sampled after each `scratch.checkpoint` call."""
    before = get_scratch_file_sizes(spark)
    sizes = []
    original_checkpoint = scratch.checkpoint

    def checkpoint_and_measure(df):
        checkpointed = original_checkpoint(df)
        sizes.append(measure_bytes_added(spark, before))
        return checkpointed

    with mock.patch.object(scratch, "checkpoint", checkpoint_and_measure):
        job()
    return max(sizes)


@pytest.fixture
def ratings_in_waves(spark):
    df = make_session_with_limits(spark, ratings_per_block=600).range(6000)
    return df.selectExpr(
        "id div 3 AS user_id",
        "pmod(hash(id), 499) AS movie_id",
        "id % 7 + 1d AS rating",
    )


@pytest.fixture
def ratings(spark):
    df = make_session_with_limits(spark, ratings_per_block=3000).range(6000)
    return df.selectExpr(
        "id div 3 AS user_id", "id % 499 AS movie_id", "id % 7 + 1d AS rating"
    )


MODEL_BYTES = (2000 + 499) * 20 * 8


@pytest.mark.parametrize("confidence", [None, 10.0])
def test_fit_retains_one_copy_of_factors(spark, ratings, confidence):
    with RatingMatrix(ratings) as matrix:
        before = get_scratch_file_sizes(spark)
        model = matrix.fit(FactorSettings(iterations=3, confidence=confidence))
        assert measure_bytes_added(spark, before) < 1.15 * MODEL_BYTES
    assert model.factors.count() == 2000 + 499


def test_fit_never_stores_all_iteration_messages_at_once(spark):
    df = make_session_with_limits(spark, ratings_per_block=1000).range(12_000)
    ratings = df.selectExpr(
        "id div 6 AS user_id",
        "pmod(hash(id), 500) AS movie_id",
        "id % 7 + 1d AS rating",
    )
    model_bytes = (2000 + 500) * 20 * 8
    sizes = []
    original_checkpoint = scratch.checkpoint

    def checkpoint_and_measure(input_df):
        checkpointed = original_checkpoint(input_df)
        sizes.append(measure_bytes_added(spark, before))
        return checkpointed

    with RatingMatrix(ratings) as matrix:
        before = get_scratch_file_sizes(spark)
        checkpoint_patch = mock.patch.object(
            scratch, "checkpoint", checkpoint_and_measure
        )
        with checkpoint_patch, matrix.temporary_fit(FactorSettings(iterations=2)):
            assert max(sizes) < 3 * model_bytes
        assert measure_bytes_added(spark, before) < 0.1 * model_bytes


def test_fold_in_does_not_copy_vectors_per_rating(spark):
    session = make_session_with_limits(spark, broadcast_bytes=0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    vectors = np.random.default_rng(0).normal(size=(1000, 20))
    ratings = session.range(8000).selectExpr(
        "id % 97 AS user_id", "id div 8 AS movie_id", "3d AS rating"
    )
    before = get_scratch_file_sizes(spark)
    users = fold_in_users(
        ratings, make_table(session, "movie_vectors", [*enumerate(vectors)])
    )
    assert not re.search(r"SortMergeJoin.* \[movie_id", get_executed_plan(users))
    assert measure_bytes_added(spark, before) < 4 * vectors.nbytes
    assert users.count() == 97


def test_baseline_disk_usage_does_not_grow_with_iterations(spark, ratings):
    before = get_scratch_file_sizes(spark)
    baseline = fit_baseline(ratings, iterations=6)
    assert measure_bytes_added(spark, before) < 50 * 6000
    assert baseline.count() == 2000 + 499


def test_partitioned_ratings_are_checkpointed_only_in_blocks(spark, ratings):
    before = get_scratch_file_sizes(spark)
    matrix = RatingMatrix(ratings)
    new_files = get_scratch_file_sizes(spark).keys() - before.keys()
    checkpoints = {path.parent for path in new_files if path.name.startswith("part-")}
    # The extra checkpoint stores the user and movie IDs.
    assert len(checkpoints) == len(matrix.blocks) + 1


def test_warm_start_never_stores_two_copies_of_user_vectors(spark, ratings_in_waves):
    vectors = [*enumerate(np.random.default_rng(0).normal(size=(499, 20)))]
    vectors_df = make_table(ratings_in_waves.sparkSession, "movie_vectors", vectors)
    with RatingMatrix(ratings_in_waves) as matrix:
        peak = measure_peak_bytes(
            spark, lambda: matrix.fit(FactorSettings(iterations=1), vectors_df)
        )
    assert peak < 2 * MODEL_BYTES


def test_blocks_use_under_16_bytes_per_rating(ratings):
    with RatingMatrix(ratings) as matrix:
        assert (
            sum(side.toArrow()["data"].nbytes for side in matrix.blocks.values())
            < 16 * 6000
        )


def test_closed_matrix_retains_only_user_and_movie_ids(spark, ratings):
    before = get_scratch_file_sizes(spark)
    matrix = RatingMatrix(ratings)
    after_init = get_scratch_file_sizes(spark)
    with matrix:
        assert measure_bytes_added(spark, after_init) > 0
    assert measure_bytes_added(spark, after_init) < 1000
    remaining_files = get_scratch_file_sizes(spark).keys() - before.keys()
    assert (
        len({path.parent for path in remaining_files if path.name.startswith("part-")})
        == 1
    )


def test_model_fitted_in_waves_is_read_without_shuffle(spark, ratings_in_waves):
    before = get_scratch_file_sizes(spark)
    factors = fit_factors(ratings_in_waves, FactorSettings(iterations=1))
    assert "Exchange" not in get_executed_plan(factors)
    assert measure_bytes_added(spark, before) < 1.4 * MODEL_BYTES
    assert factors.count() == 2000 + 499


def test_implicit_fit_does_not_retain_deduplicated_interactions(spark):
    ratings = spark.range(60_000).selectExpr(
        "id % 307 AS user_id", "id % 211 AS movie_id"
    )
    before = get_scratch_file_sizes(spark)
    factors = fit_implicit_factors(
        ratings, FactorSettings(rank=2, iterations=1, confidence=10.0)
    )
    assert measure_bytes_added(spark, before) < 2 * 60_000
    assert factors.count() == 307 + 211


def test_large_holdout_does_not_reshuffle_ratings_on_each_read(strained):
    rows = [(user, movie, 3.0) for user in range(8) for movie in range(user)]
    training, test = hold_out_latest(
        make_table(strained, "ratings", [*rows, (7, 6, 1.0)])
    )
    assert "Exchange" not in get_executed_plan(training)
    holdout = [(5, 4, 3.0), (6, 5, 3.0), (7, 6, 1.0), (7, 6, 3.0)]
    assert sorted(map(tuple, test.collect())) == holdout
    assert sorted(map(tuple, training.collect())) == [
        row for row in rows if row not in holdout
    ]


def test_per_group_models_are_read_without_shuffle(ratings_in_waves):
    grouped = ratings_in_waves.withColumn(
        "cluster_id", ratings_in_waves["movie_id"] % 3
    )
    factors = fit_factors(grouped, FactorSettings(iterations=1), ["cluster_id"])
    assert "Exchange" not in get_executed_plan(factors)
    assert (
        factors.count()
        == grouped.select("cluster_id", "user_id").distinct().count() + 499
    )


def test_temporary_checkpoints_removes_only_checkpoints_created_in_scope(spark):
    existing = scratch.checkpoint(spark.range(5))
    before = get_scratch_file_sizes(spark)
    with scratch.temporary_checkpoints():
        temporary_dfs = run_concurrently(
            spark, *[lambda: scratch.checkpoint(existing)] * 2
        )
        assert [len(df.collect()) for df in temporary_dfs] == [5, 5]
    assert measure_bytes_added(spark, before) == 0
    assert existing.count() == 5
