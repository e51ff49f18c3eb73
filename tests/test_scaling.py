"""Tests for the scaling utilities that bound task and broadcast sizes."""

from itertools import accumulate, product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from reelkin.scaling.edges import edges_by
from reelkin.scaling.ordering import with_running_totals, with_lead
from reelkin.scaling.sizing import (
    materialize_lookup,
    collect_model,
    fits_broadcast,
    semi_join,
)
from reelkin.scaling.skew import KeySplit, grid_join
from reelkin.sources import folders
from reelkin.sources.scratch import (
    checkpoint,
    get_checkpoint_root,
    checkpoint_with_stats,
    temporary_table,
)
from tests.building import get_executed_plan, make_session_with_limits, make_table
from tests.comparing import assert_rows_equal


def make_skewed_table(spark, n_rows):
    """Create a DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000 + 1)
    return spark.range(n_rows).select(key.alias("key"), "id")


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_hot_key_is_salted_into_bounded_shards(spark, broadcast_bytes):
    session = make_session_with_limits(spark, broadcast_bytes=broadcast_bytes)
    df = make_skewed_table(session, 300_000)
    split = KeySplit.measure(df, ["key"], ["id"], limit=5000)
    shard_counts = split.scatter(df).groupBy(split.group_columns).count()
    total_rows, max_shard_rows = shard_counts.agg(
        F.sum("count"), F.max("count")
    ).first()

    assert total_rows == 300_000
    assert max_shard_rows < 6000
    assert split.n_rows == pytest.approx(total_rows, rel=0.1)
    replicated_keys = split.replicate(df.select("key").distinct())
    assert (
        split.scatter(df).join(replicated_keys, split.group_columns).count()
        == total_rows
    )


def test_unskewed_keys_are_not_salted(spark):
    df = make_skewed_table(spark, 3000)
    split = KeySplit.measure(df, ["key"], ["id"])
    assert split.group_columns == ["key"]
    assert split.scatter(df) is df


def test_grid_join_matches_inner_join(strained):
    left = [(0, n) for n in range(50)] + [(1, 1), (2, 1), (3, 1)]
    right = [(0, n) for n in range(40)] + [(1, n) for n in range(40)] + [(2, 1), (4, 1)]
    joined = grid_join(
        make_table(strained, "key bigint, x bigint", left),
        make_table(strained, "key bigint, y bigint", right),
        ["key"],
        "x",
        "y",
    )
    assert_rows_equal(
        joined, [(a, x, y) for (a, x), (b, y) in product(left, right) if a == b]
    )


def test_broadcast_size_check_includes_strings_and_arrays(spark):
    session = make_session_with_limits(spark, broadcast_bytes=1000)
    schema = "title string, genres array<string>"
    assert fits_broadcast(make_table(session, schema, [("short", ["a"]), (None, None)]))
    assert not fits_broadcast(make_table(session, schema, [("long" * 300, [])]))
    assert not fits_broadcast(make_table(session, schema, [("", ["long" * 100] * 3)]))


def test_lookup_too_large_to_broadcast_uses_skew_join(spark):
    session = make_session_with_limits(spark, broadcast_bytes=100)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = make_skewed_table(session, 60_000)
    joined = df.join(materialize_lookup(df.groupBy("key").count()), "key")
    assert "SortMergeJoin(skew=true)" in get_executed_plan(joined.agg(F.sum("id")))


@pytest.mark.parametrize("broadcast_bytes", [2**20, 4000, 0])
def test_semi_join_keeps_matching_rows_with_or_without_bitmap(spark, broadcast_bytes):
    session = make_session_with_limits(spark, broadcast_bytes=broadcast_bytes)
    join_keys = session.range(-70, 7000, 7).select(col("id").cast("int"))
    actual = semi_join(session.range(20_000), join_keys.union(join_keys))
    assert_rows_equal(actual, [(n,) for n in range(0, 7000, 7)])


def test_collect_model_rejects_oversized_model(spark):
    with pytest.raises(ValueError, match="More than 5 genres"):
        collect_model(make_session_with_limits(spark, model_rows=5).range(6), "genres")


def test_running_totals_accumulate_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    order = [desc(col("id") % 3), "id"]
    totals = with_running_totals(
        session.range(500), order, place=lit(1), total=col("id")
    )
    ids = sorted(range(500), key=lambda n: (-(n % 3), n))
    assert_rows_equal(
        totals, list(zip(ids, range(1, 501), accumulate(ids), strict=True))
    )


def test_lead_returns_next_value_for_skewed_and_unskewed_keys(strained):
    sizes = {1: 60, 2: 40, 3: 2}
    rows = [(key, step) for key, size in sizes.items() for step in range(size)]
    steps = make_table(strained, "key bigint, step bigint", rows)
    expected = [
        (key, step, step + 1 if step + 1 < sizes[key] else None) for key, step in rows
    ]
    assert_rows_equal(with_lead(steps, "key", ["step"], "step", "next"), expected)


def test_partitioned_edges_are_not_reshuffled(spark):
    edges = checkpoint(make_skewed_table(spark, 3000))
    with edges_by(edges, "key", "id", order="id") as join_edges:
        plan = get_executed_plan(join_edges(spark.range(5).toDF("key")))
    assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]


def test_partitioned_edges_survive_cache_eviction(spark):
    edges = checkpoint(make_skewed_table(spark, 3000))
    with edges_by(edges, "key", "id", order="id") as join_edges:
        spark.catalog.clearCache()
        assert join_edges(spark.range(1).toDF("key")).count() == 1000


def test_temporary_table_uses_checkpoint_dir_and_is_cleaned_up(spark):
    with temporary_table(spark, spark.range(3)) as temp_df:
        path = temp_df.inputFiles()[0]
        assert temp_df.count() == 3
    assert get_checkpoint_root(spark).removeprefix("file:") in path
    assert not folders.exists(spark, path)


def test_size_estimates_stay_bounded_across_repeated_self_joins(spark):
    df = spark.range(100)
    for _ in range(3):
        df = checkpoint_with_stats(df.join(df, "id"))
    assert (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        < 10_000
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
