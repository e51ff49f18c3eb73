"""Tests for persisted tables with replayed, out-of-order and interrupted batches."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from reelkin.operators.changes import apply_rating_events
from reelkin.operators.similarity import with_pair_cosine, pair_stats
from reelkin.plans import updates, updates_sql
from reelkin.sources.tables import read_table
from reelkin.sources.versioned import VersionedTable
from reelkin.stores.anchor_history import AnchorHistory
from reelkin.stores.latest import Catalog, CurrentRatings, GenreFeatures
from reelkin.stores.pair_table import PairTable
from tests import odd_tables
from tests.building import (
    make_timestamp,
    get_executed_plan,
    make_session_with_limits,
    make_table,
)
from tests.comparing import as_tuples, assert_matches_sql, assert_rows_equal

pytestmark = pytest.mark.side_by_side

SCHEMA = "key bigint, value string"


def make_populated_table(spark, table_dir):
    store = VersionedTable(spark, str(table_dir), SCHEMA, ["key"])
    store.publish(make_table(spark, SCHEMA, [(1, "a"), (2, "b"), (2, "c"), (3, "d")]))
    return store


def test_merge_upserts_and_deletes_by_key(spark, table, tmp_path):
    store = make_populated_table(spark, tmp_path)
    store.merge(
        table(SCHEMA, [(2, "x"), (4, "y")]), remove=table(SCHEMA, [(2,), (3,), (9,)])
    )
    store.merge(table(SCHEMA, [(3, "z")]), remove=table(SCHEMA, [(4,)]))
    assert_rows_equal(store.read(), [(1, "a"), (2, "x"), (3, "z")])
    assert_rows_equal(store.read(as_of=2), [(1, "a"), (2, "x"), (4, "y")])


def test_read_deduplicates_changed_keys_before_anti_join(strained, table, tmp_path):
    store = make_populated_table(strained, tmp_path)
    store.merge(table(SCHEMA, [(2, str(n)) for n in range(50)]))
    plan = get_executed_plan(store.read())
    assert "HashAggregate(keys=[key" in plan[plan.index("LeftAnti") :]


def test_merge_is_idempotent_per_label(spark, table, tmp_path):
    store = make_populated_table(spark, tmp_path)
    for value in ("first", "replayed"):
        store.merge(table(SCHEMA, [(1, value)]), label="batch-7")
    assert_rows_equal(store.read_matching(table("key bigint", [(1,)])), [(1, "first")])


def test_failed_write_preserves_last_committed_version(spark, table, tmp_path):
    store = make_populated_table(spark, tmp_path)
    original_rows = as_tuples(store.read())
    with pytest.raises(PySparkException):
        store.publish(
            store.read().withColumn("value", raise_error("stop").cast("string"))
        )
    store.merge(table(SCHEMA, [(1, "unfinished")]))
    Path(store.pointer_path(2)).unlink()
    store = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert_rows_equal(store.read(), original_rows)
    store.merge(table(SCHEMA, [(5, "e")]))
    assert_rows_equal(store.read(), [*original_rows, (5, "e")])


@pytest.mark.parametrize(("n_rows", "kind"), [(10, "full"), (50_000, "folded")])
def test_compaction_rewrites_table_only_for_large_changes(
    spark, table, tmp_path, n_rows, kind
):
    store = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])
    store.publish(table(SCHEMA, [(key, "old") for key in range(n_rows)]))
    store.max_change_sets = 2
    for key in (1, 2, 3, 4):
        upserts = table(SCHEMA, [(-key, "new"), (0, f"edit {key}")])
        store.merge(upserts, remove=table(SCHEMA, [(key,)]))

    kinds = [version.kind for version in store.versions()]
    assert kinds == ["full", "changes", "changes", kind, "changes"]
    superseded = store.versions()[0 if kind == "full" else 1 : 3]
    assert store.superseded_folders() == [store.path(version) for version in superseded]
    unchanged = [(key, "old") for key in range(5, n_rows)]
    assert_rows_equal(
        store.read(),
        [*((-key, "new") for key in (1, 2, 3, 4)), (0, "edit 4"), *unchanged],
    )


def test_lookup_prunes_unrelated_buckets(spark, table, tmp_path):
    session = make_session_with_limits(spark, bucket_bytes=2000)
    store = VersionedTable(session, str(tmp_path), SCHEMA, ["key"], bucket_by=["key"])
    store.publish(table(SCHEMA, [(key, "old") for key in range(6000)]))
    store.merge(
        table(SCHEMA, [(key, "new") for key in range(900)]), table(SCHEMA, [(1000,)])
    )
    snapshot, change_set = store.live_versions()
    assert snapshot.n_buckets >= 16 > change_set.n_buckets > 1

    actual = store.read_matching(table("key int", [(5,), (1000,), (5000,)]))
    assert_rows_equal(actual, [(5, "new"), (5000, "old")])
    assert len(actual.inputFiles()) <= 6
    assert store.read().count() == 5999


def test_latest_version_is_resolved_without_scanning_history(spark, tmp_path):
    store = make_populated_table(spark, tmp_path)
    for version in range(2, 10_001):
        Path(store.pointer_path(version)).hardlink_to(store.pointer_path(1))
    reopened = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])
    with mock.patch.object(
        reopened, "pointer_path", wraps=reopened.pointer_path
    ) as pointer_spy:
        assert (reopened.version_number(), reopened.read().count()) == (10_000, 4)
    assert pointer_spy.call_count < 60


@pytest.mark.parametrize(
    ("query", "base"),
    [
        (updates.merge_rating_events, "ratings"),
        (updates.merge_catalog_changes, "movies"),
        (updates.update_pair_similarities, "ratings"),
        (updates.extend_genre_features, "movies"),
        (updates.refresh_neighbour_lists, "ratings"),
    ],
)
def test_store_rejects_changed_base_table(spark, tmp_path, query, base):
    tables = {name: rows[:5] for name, rows in odd_tables.build().items()}
    output = tmp_path / "out"
    query(spark, odd_tables.write_tables(tmp_path, tables), str(output))
    with pytest.raises(ValueError, match="holds another run"):
        query(
            spark,
            odd_tables.write_tables(tmp_path, {base: tables[base][:1]}),
            str(output),
        )


@pytest.mark.parametrize(
    ("kind", "base", "feed", "statement"),
    [
        (CurrentRatings, "ratings", "rating_events", updates_sql.MERGE_RATING_EVENTS),
        (Catalog, "movies", "catalog_changes", updates_sql.MERGE_CATALOG_CHANGES),
    ],
    ids=["ratings", "catalog"],
)
def test_store_handles_out_of_order_and_replayed_batches(
    spark, table, odd_data, tmp_path, kind, base, feed, statement
):
    store = kind(spark, str(tmp_path))
    rows = odd_tables.build()[feed]
    store.load(read_table(spark, odd_data, base))
    for start in (2, 0, 1):
        store.apply(table(feed, rows[start::3]))
    versions = store.table.versions()
    store.load(read_table(spark, odd_data, base))
    store.apply(table(feed, rows[::2]))
    assert store.table.versions() == versions
    assert_matches_sql(store.read(), odd_data, statement)


def test_stored_vectors_stay_valid_as_genres_are_added(spark, table, tmp_path):
    store = GenreFeatures(spark, str(tmp_path))
    store.load(table("movies", [(1, None, "B|A"), (2, None, "A"), (3, None, "B")]))
    changes = [
        (7, 2, None, "Z|B", False, make_timestamp(days=5)),
        (8, 3, None, "Ignored", True, make_timestamp(days=5)),
    ]
    store.apply(table("catalog_changes", changes))
    store.apply(
        table(
            "catalog_changes",
            [(1, 3, None, "Late", False, make_timestamp(days=1)), *changes],
        )
    )
    assert store.vocabulary() == ["B", "A", "Z", "Late"]
    assert_rows_equal(store.read(), [(1, [1, 1, 0, 0], None), (2, [1, 0, 1, 0], 7)])


def test_incremental_pair_sums_match_full_recomputation(
    spark, table, odd_data, tmp_path, stopping
):
    ratings = read_table(spark, odd_data, "ratings")
    events = odd_tables.build()["rating_events"]
    pairs = PairTable(ratings, str(tmp_path))
    pairs.load()
    pairs.apply(table("rating_events", events[::3]))
    with stopping("before", pairs.sums.folder):
        pairs.apply(table("rating_events", events[1::3]))
    pairs.apply(table("rating_events", events[2::3]))

    versions = pairs.sums.versions()
    assert pairs.apply(table("rating_events", events)).isEmpty()
    assert pairs.sums.versions() == versions
    final_ratings = apply_rating_events(
        ratings, table("rating_events", events).distinct()
    )
    assert_rows_equal(
        pairs.read(), as_tuples(with_pair_cosine(pair_stats(final_ratings)))
    )


def test_deleting_extreme_rating_does_not_lose_precision(table, tmp_path):
    rows = [
        (1, 10, 1e12),
        (1, 20, 0.7),
        (2, 10, 0.1),
        (2, 20, 0.3),
        (3, 10, 0.2),
        (3, 20, 0.1),
    ]
    pairs = PairTable(table("ratings", rows), str(tmp_path))
    pairs.load()
    changed_pairs = pairs.apply(
        table(
            "rating_events",
            [(1, 1, 10, None, True, make_timestamp(), make_timestamp())],
        )
    )
    assert_rows_equal(changed_pairs, [(10, 20, 3, 2, 0.5**0.5)])


def test_backfill_overwrites_only_requested_month_partitions(spark, table, tmp_path):
    def make_ratings(*rows):
        return table("ratings", [(1, 231, 4.0, make_timestamp(days=-70)), *rows])

    history = AnchorHistory(spark, str(tmp_path), anchor=231)
    monthly_rows = [
        (1, 5, 2.0, make_timestamp(days=-40)),
        (1, 6, 2.0, make_timestamp(days=-9)),
        (1, 7, 2.0, make_timestamp()),
    ]
    history.backfill(make_ratings(*monthly_rows))
    history.backfill(
        make_ratings((1, 8, -2.0, make_timestamp(seconds=-1))),
        [date(2024, 11, 3), date(2024, 12, 1)],
    )
    assert_rows_equal(
        history.read(),
        [(8, date(2024, 12, 1), 1, 1, -1), (7, date(2025, 1, 1), 1, 1, 1)],
    )
    latest_version_dir = Path(history.table.path(history.table.versions()[-1]))
    assert (latest_version_dir / "month_start=2024-12-01").is_dir()
    assert not (latest_version_dir / "month_start=2025-01-01").exists()


def test_refresh_processes_new_files_and_resumes_after_failure(
    spark, tmp_path, stopping
):
    tables = odd_tables.build()
    output = tmp_path / "output"
    events = tables.pop("rating_events")
    data_dir = odd_tables.write_tables(tmp_path, tables)
    odd_tables.append_table_file(tmp_path, "rating_events", events[:200])
    updates.refresh_neighbour_lists(spark, data_dir, str(output))

    odd_tables.append_table_file(tmp_path, "rating_events", events[200:])
    with stopping("before", f"{output}/neighbours"):
        updates.refresh_neighbour_lists(spark, data_dir, str(output))
    existing_paths = set(output.glob("*/*"))

    for _ in range(2):
        neighbours = updates.refresh_neighbour_lists(spark, data_dir, str(output))
        assert_matches_sql(neighbours, data_dir, updates_sql.REFRESH_NEIGHBOUR_LISTS)
    assert [
        version.parent.name for version in set(output.glob("*/*")) - existing_paths
    ] == ["neighbours"]
